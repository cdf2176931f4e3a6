"""Detection of hot keys with too many rows for one task, such as a hit song, shared account or repeated timestamp.

Hot keys are estimated from a sample. They only affect how rows are distributed, so false positives and false
negatives never change a result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.sizes import estimate_size_bytes, get_shuffle_partitions

SAMPLE_FRACTION_SETTING = "spark.playmart.skew.sampleFraction"

# At the default fraction, a key needs about 20,000 rows to be detected. Smaller groups fit easily in one task.
_DEFAULT_SAMPLE_FRACTION = "0.001"
MIN_SAMPLE_COUNT = 20
_MIN_SAMPLE_BYTES = 32 * MIN_SAMPLE_COUNT

Transform = Callable[[DataFrame], DataFrame]
HotKeySource = DataFrame | list[int] | None


def hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would each fill over half a shuffle partition, which bounds their number."""
    hashes = df.select(F.xxhash64(*keys).alias("hash"))
    if estimate_size_bytes(hashes) < _MIN_SAMPLE_BYTES / get_sample_fraction(df):
        return []
    counts = hashes.sample(get_sample_fraction(df), seed=0).rollup("hash").count()
    max_keys = get_max_hot_keys(df)
    return select_hot_hashes(
        dict(counts.orderBy(F.desc("count")).take(max_keys + 1)), max_keys
    )


def get_sample_fraction(df: DataFrame) -> float:
    return float(
        df.sparkSession.conf.get(SAMPLE_FRACTION_SETTING, _DEFAULT_SAMPLE_FRACTION)
    )


def get_max_hot_keys(df: DataFrame) -> int:
    return 2 * get_shuffle_partitions(df)


def select_hot_hashes(top_counts: dict[int | None, int], max_keys: int) -> list[int]:
    """Select the hot hashes from a sample's highest counts. `top_counts[None]` holds the total sample size."""
    threshold = max(top_counts.pop(None, 0) / max_keys, MIN_SAMPLE_COUNT)
    return [key for key, count in top_counts.items() if count > threshold]


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_transform: Transform,
    profile: HotKeySource = None,
) -> DataFrame:
    """Apply `transform` to groups that fit in one task and its distributed equivalent `hot_transform` to the rest.

    `profile` is either a DataFrame with the same keys that is cheaper to sample, such as the source table of `df`,
    or a precomputed list of hot key hashes.
    """
    hot_hashes = (
        profile
        if isinstance(profile, list)
        else hot_keys(df if profile is None else profile, keys)
    )
    if not hot_hashes:
        return transform(df)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    return transform(df.filter(~is_hot)).unionByName(hot_transform(df.filter(is_hot)))


def apply_with_single_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_transform: Transform | None = None,
) -> DataFrame:
    """Apply a `transform` whose groupings and windows all include `keys`, sharing one shuffle between them.

    Hot groups skip the repartition. They use `hot_transform` if given, or else `transform` with Spark's default
    plan, which partially aggregates their rows before each shuffle.
    """
    return transform_by_group_size(
        df,
        keys,
        lambda groups_df: transform(groups_df.repartition(*keys)),
        hot_transform or transform,
    )


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    aggregate: Column,
    profile: HotKeySource = None,
) -> DataFrame:
    """Add a per-group aggregate to each row, like a window function. Null keys are grouped like any other value.

    Rows in hot groups are not shuffled. Instead, their aggregates (one row per hot key) are broadcast.
    """

    def apply_window(groups_df: DataFrame) -> DataFrame:
        return groups_df.withColumn(
            output_col, aggregate.over(Window.partitionBy(*keys))
        )

    def apply_broadcast_join(groups_df: DataFrame) -> DataFrame:
        keyed_df = groups_df.withColumn("_group", F.struct(*keys))
        aggregated_df = keyed_df.groupBy("_group").agg(aggregate.alias(output_col))
        return keyed_df.join(F.broadcast(aggregated_df), "_group").drop("_group")

    return transform_by_group_size(
        df, keys, apply_window, apply_broadcast_join, profile
    )
