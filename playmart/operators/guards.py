"""Filters that exclude existing keys from an insert, making loads idempotent.

Spark plans a literal NOT IN as a broadcast of the entire set, regardless of size. These helpers produce the same
results with regular joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.operators.periods import DayRanges
from playmart.operators.profiles import DataProfile
from playmart.operators.sizes import fits_broadcast
from playmart.storage.scratch import COMPACT_CODEC, materialize


def with_not_in(
    df: DataFrame, key: str, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the result of `key NOT IN lookup_df`, using SQL's three-valued logic."""
    keys_df = lookup_df.select(key)
    summary = keys_df.agg(
        F.struct(
            (F.count("*") == 0).alias("empty"),
            F.bool_or(F.isnull(key)).alias("has_null"),
        )
    )
    joined_df = skew_join(
        df, keys_df.distinct().withColumn("_found", F.lit(True)), [key], "left"
    )
    not_in_expr = (
        F.when(F.col("_set.empty"), True)
        .when(F.col("_found"), False)
        .when(F.isnotnull(key) & ~F.col("_set.has_null"), True)
    )
    return joined_df.withColumn("_set", summary.scalar()).select(
        *df.columns, not_in_expr.alias(output_col)
    )


def where_not_in(
    df: DataFrame,
    key: str,
    lookup_df: DataFrame,
    profile: DataFrame | DataProfile | None = None,
) -> DataFrame:
    """Return the rows where `key NOT IN lookup_df` is true. The key must be non-null in `lookup_df`."""
    return skew_join(
        drop_null_keys_unless_empty(df, key, lookup_df),
        lookup_df,
        [key],
        "left_anti",
        profile,
    ).select(*df.columns)


def drop_null_keys_unless_empty(
    df: DataFrame, key: str, lookup_df: DataFrame
) -> DataFrame:
    """Drop rows with a null key unless `lookup_df` is empty, matching SQL's NOT IN semantics."""
    return df if lookup_df.isEmpty() else df.filter(F.isnotnull(key))


def anti_join_existing(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    time_key: str,
    profile: DataProfile | None = None,
    scratch: ExitStack | None = None,
) -> DataFrame:
    """Return the rows whose keys have no match in `existing_df`. Rows with a null key are always kept.

    `time_key` is the key column that holds epoch milliseconds. If `existing_df` is too large to broadcast, its
    scan is pruned to the days in `df`, or in the `profile` of its source table. Only rows from days also present
    in `existing_df` are shuffled for the anti join. This split evaluates `df` twice unless `scratch` is given,
    in which case `df` is materialized until `scratch` closes.
    """
    profile = profile or DataProfile(df, time_key, [keys])
    if fits_broadcast(existing_df.select(*keys)):
        return skew_join(df, existing_df, keys, "left_anti", profile).select(
            *df.columns
        )
    existing_df = existing_df.filter(profile.days.hold(time_key))
    df = materialize(df, scratch, COMPACT_CODEC) if scratch else df
    may_exist = DayRanges.of(time_key, existing_df).hold(time_key)
    unmatched_df = skew_join(
        df.filter(may_exist), existing_df, keys, "left_anti", profile
    )
    return df.filter(~may_exist | F.isnull(time_key)).unionByName(unmatched_df)
