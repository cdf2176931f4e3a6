"""Skew-tolerant lead, lag and row numbering.

A regular window sends an entire group to one task, and a shared account or a stuck session can make up much
of a table. Such groups are first deduplicated, then range-partitioned on the full sort key. The ranges are
processed independently and recombined, so a group is split even when all its timestamps are equal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import HOUR, floor_div
from playmart.operators.joins import skew_join
from playmart.operators.sizes import get_shuffle_partitions
from playmart.operators.skew import apply_with_single_shuffle
from playmart.storage.scratch import materialize

NeighborOffsets = Mapping[str, tuple[str, int]]


def aggregate_with_neighbors(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *values: Column,
    **neighbors: tuple[str, int],
) -> DataFrame:
    """Return one row per distinct `keys` and `order`, with the `values` aggregates and lead/lag columns.

    For example, `next_page=("page", 1)` reads the next row; an offset of -1 reads the previous row.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys, *order).agg(*values)
            if values
            else df.select(*keys, *order).distinct()
        )

    def apply_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        return aggregate(df).withColumns(
            {name: F.lead(*args).over(window) for name, args in neighbors.items()}
        )

    def apply_by_range(df: DataFrame) -> DataFrame:
        return _add_neighbors_across_ranges(aggregate(df), keys, order, neighbors)

    return apply_with_single_shuffle(rows, keys, apply_window, apply_by_range)


def distinct_with_next_timestamp(
    rows: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Deduplicate rows and add the next strictly later `time_col` in each group. Input columns must be non-null."""

    def apply_window(df: DataFrame) -> DataFrame:
        later_window = (
            Window.partitionBy(*keys)
            .orderBy(F.desc(time_col))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return df.distinct().withColumn(output_col, F.min(time_col).over(later_window))

    def apply_by_range(df: DataFrame) -> DataFrame:
        timestamps_df = _add_neighbors_across_ranges(
            df.select(*keys, time_col).distinct(),
            keys,
            [time_col],
            {output_col: (time_col, 1)},
        )
        return skew_join(df.distinct(), timestamps_df, [*keys, time_col], profile=df)

    return apply_with_single_shuffle(rows, keys, apply_window, apply_by_range)


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group, ordered by `time_col`.

    `time_col` must be unique within a group, and both `keys` and `time_col` must be non-null.
    """

    def apply_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(time_col))
            .cast("bigint"),
        )

    def apply_by_hour(df: DataFrame) -> DataFrame:
        hourly_df = df.withColumn("_hour", floor_div(time_col, HOUR))
        cumulative_window = Window.partitionBy(*keys).orderBy("_hour")
        offsets_df = (
            hourly_df.groupBy(*keys, "_hour")
            .agg(F.count("*").alias("_size"))
            .select(
                *keys,
                "_hour",
                (F.sum("_size").over(cumulative_window) - F.col("_size")).alias(
                    "_earlier"
                ),
            )
        )
        row_number = F.col("_earlier") + F.row_number().over(
            Window.partitionBy(*keys, "_hour").orderBy(time_col)
        )
        return hourly_df.join(offsets_df, [*keys, "_hour"]).select(
            *rows.columns, row_number.alias(output_col)
        )

    return apply_with_single_shuffle(rows, keys, apply_window, apply_by_hour)


def _add_neighbors_across_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], neighbors: NeighborOffsets
) -> DataFrame:
    """Compute lead/lag values within each range partition, using a group-wide window only for boundary rows."""
    max_offset = max(abs(offset) for _, offset in neighbors.values())
    range_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*order)

    # Wrap values in structs to distinguish a null value from a missing row.
    lead_exprs = {
        name: F.lead(F.struct(source_col), offset)
        for name, (source_col, offset) in neighbors.items()
    }
    is_boundary = (
        F.lag(F.lit(1), max_offset).over(range_window).isNull()
        | F.lead(F.lit(1), max_offset).over(range_window).isNull()
    )
    # Range boundaries come from a sample, so materialize each row's range id to keep it stable.
    partitioned_df = df.repartitionByRange(get_shuffle_partitions(df), *keys, *order)
    windowed_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    ).withColumns(
        {"_edge": is_boundary}
        | {name: expr.over(range_window) for name, expr in lead_exprs.items()}
    )
    boundary_exprs = {
        name: F.coalesce(name, expr.over(group_window))
        for name, expr in lead_exprs.items()
    }
    combined_df = windowed_df.filter("NOT _edge").unionByName(
        windowed_df.filter("_edge").withColumns(boundary_exprs)
    )
    neighbor_cols = (
        F.col(name)[source_col].alias(name)
        for name, (source_col, _) in neighbors.items()
    )
    return combined_df.select(*df.columns, *neighbor_cols)
