"""Equi-joins that keep partitions balanced when join keys are skewed.

Adaptive query execution only splits a skewed join if both sides come directly from a shuffle. That excludes
the common case of a lookup that was just aggregated by the join key, so skew is handled explicitly here.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.nulls import all_not_null
from playmart.operators.profiles import DataProfile
from playmart.operators.sizes import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from playmart.operators.skew import hot_keys
from playmart.storage.scratch import COMPACT_CODEC, materialize

# Estimates of the stored lookup size per key, tried in order until the selected rows fit in a broadcast.
_BYTES_PER_KEY = (64, 128, 1024)
_SAMPLED_ROWS_PER_KEY = 20


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    profile: DataFrame | DataProfile | None = None,
) -> DataFrame:
    """Join `df` with `lookup_df` (inner, left, left_semi or left_anti), handling key skew in `df`.

    The lookup is broadcast if it is confirmed to be small. Otherwise both sides are shuffled and hot keys are
    salted. Detecting hot keys scans `df`, or uses `profile` if given: either a cheaper DataFrame with the same
    keys (typically the source table of `df`) or a shared `DataProfile`.
    """
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if is_semi_or_anti:
        lookup_df = lookup_df.select(*keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    if is_semi_or_anti:
        lookup_df = lookup_df.distinct()
    if estimate_size_bytes(lookup_df) <= get_broadcast_threshold(lookup_df):
        # The size is underestimated, so force a sort-merge join to prevent an automatic broadcast.
        lookup_df = lookup_df.hint("merge")
    if isinstance(profile, DataProfile):
        return salted_join(df, lookup_df, keys, how, profile.hot_keys(keys))
    return salted_join(
        df, lookup_df, keys, how, hot_keys(df if profile is None else profile, keys)
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    source_df: DataFrame,
    scratch: ExitStack,
    profile: DataProfile | None = None,
) -> DataFrame:
    """Inner join with a lookup too large to broadcast, shuffling only the rows with infrequent keys.

    Lookup rows are broadcast for as many of the most frequent keys as fit. Frequencies are estimated from a sample
    of `source_df`, the stored table that `df` derives from; they affect only the join strategy, never the result.
    `df` is evaluated twice, and the result remains readable until `scratch` closes.
    """
    key_limits = [
        max_keys
        for key_bytes in _BYTES_PER_KEY
        if (max_keys := get_broadcast_threshold(df) // key_bytes) > 0
    ]
    fraction = min(
        1.0,
        _SAMPLED_ROWS_PER_KEY * max(key_limits, default=0) / max(source_df.count(), 1),
    )
    key_hash = _hash_join_keys(df, keys)
    is_frequent = key_hash == F.col("_hash")
    counts = source_df.sample(fraction, seed=0).groupBy(key_hash.alias("_hash")).count()
    hot_lookup_df = lookup_df
    for max_keys in key_limits:
        counts = materialize(
            counts.orderBy(F.desc("count"), "_hash").limit(max_keys), scratch
        )
        top_hashes = F.broadcast(counts.select("_hash"))
        hot_lookup_df = materialize(
            hot_lookup_df.join(top_hashes, is_frequent, "left_semi"),
            scratch,
            COMPACT_CODEC,
        )
        if fits_broadcast(hot_lookup_df):
            # Both branches reuse any shuffle in `df`, provided no anti join or null filter is pushed into just one.
            non_null_df = df.filter(all_not_null(*keys))
            rare_df = (
                non_null_df.join(top_hashes, is_frequent, "left")
                .filter(F.isnull("_hash"))
                .drop("_hash")
            )
            shuffled_df = skew_join(
                rare_df,
                lookup_df.join(top_hashes, is_frequent, "left_anti"),
                keys,
                profile=profile or source_df,
            )
            return non_null_df.join(F.broadcast(hot_lookup_df), list(keys)).unionByName(
                shuffled_df
            )
    return skew_join(df, lookup_df, keys, profile=profile or source_df)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_hashes: Sequence[int],
) -> DataFrame:
    """Join after salting hot keys across all partitions and replicating their lookup rows for each salt.

    The salt is derived from the row's source partition id. Unlike a random number, it is stable across task
    retries, and unlike a row hash, it also distributes duplicate rows.
    """
    if not hot_hashes:
        return df.join(lookup_df, list(keys), how)
    num_salts = get_shuffle_partitions(df)
    is_hot = _hash_join_keys(df, keys).isin(list(hot_hashes))
    salted_df = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _hash_join_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys as their types in `df`, so both sides agree even if one uses a wider type."""
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))
