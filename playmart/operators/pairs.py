"""Candidate pair generation for similarity searches. Assumes the buckets are already selective."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.operators.sizes import get_shuffle_partitions
from playmart.storage.scratch import materialize

_TILE_SIZE = 256


def generate_bucket_pairs(
    df: DataFrame, bucket_cols: Sequence[str], item_col: str, size_col: str
) -> DataFrame:
    """Return pairs (a, b) of `item_col` values with a < b, once for each bucket that contains both.

    `size_col` holds the row count of each row's bucket. Large buckets are split into square tiles that are
    joined independently, so no join key produces much more than 256 x 256 pairs.
    """
    left, right = (
        df.select(*bucket_cols, size_col, F.col(item_col).alias(name)) for name in "ab"
    )
    return (
        _join_tiles(left, right, bucket_cols, size_col, size_col)
        .filter("a < b")
        .select("a", "b")
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join, splitting each key's pairs into tiles to distribute the work."""
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    counts = tagged_keys.groupBy(key).agg(
        F.count_if("is_left").alias("_lefts"),
        F.expr("count_if(NOT is_left) AS _rights"),
    )
    shared_keys = materialize(counts.filter("_lefts > 0 AND _rights > 0"))
    return _join_tiles(
        skew_join(left, shared_keys, [key]),
        skew_join(right, shared_keys, [key]),
        [key],
        "_lefts",
        "_rights",
    )


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_size_col: str,
    right_size_col: str,
) -> DataFrame:
    """Join on `keys` and tile. Both inputs need the per-key row counts in `left_size_col` and `right_size_col`."""
    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(
        df: DataFrame, axis: str, size_col: str, other_axis: str, other_size_col: str
    ) -> DataFrame:
        tile_index = F.pmod(
            F.xxhash64(*df.columns), F.ceil(F.col(size_col) / _TILE_SIZE)
        )
        other_indices = F.explode(
            F.sequence(
                F.lit(0).cast("bigint"), F.ceil(F.col(other_size_col) / _TILE_SIZE) - 1
            )
        )
        # Tiles are small but compute-heavy, so set the partition count explicitly rather than by data size.
        tiled_df = (
            df.withColumn(axis, tile_index)
            .withColumn(other_axis, other_indices)
            .drop(left_size_col, right_size_col)
        )
        return tiled_df.repartition(get_shuffle_partitions(df), *tile_keys)

    # The hint prevents a broadcast join, which would generate all of a bucket's pairs in the task that read it.
    right_tiles = assign_tiles(
        right, "_column", right_size_col, "_row", left_size_col
    ).hint("merge")
    return (
        assign_tiles(left, "_row", left_size_col, "_column", right_size_col)
        .join(right_tiles, tile_keys)
        .drop("_row", "_column")
    )
