"""Distributed surrogate key generation."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import ExitStack
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.storage.scratch import materialize

# `monotonically_increasing_id` stores the row position within a partition in its lower 33 bits.
_POSITION_BITS = 33


def with_surrogate_ids(
    rows: DataFrame, column: str, existing_df: DataFrame
) -> DataFrame:
    """Add unique, non-consecutive ids above the maximum in `existing_df`, starting at 0 if it is empty.

    Requires no shuffle or extra pass. Each id encodes the row's position in its partition, the partition id and
    the bit length of the partition id. Balanced partitions therefore consume at most 64 ids per row, regardless
    of the partition count. An id that would overflow becomes null, which the table rejects on write.
    """
    max_id = existing_df.agg(F.greatest(F.max(column), F.lit(-1))).scalar()
    partition, position = _partition_and_position(column)
    bit_length = F.length(F.bin(partition))
    offset = (
        F.call_function("shiftleft", position, bit_length) + partition
    ) * 32 + bit_length
    return rows.withColumn(column, F.monotonically_increasing_id()).withColumn(
        column, F.try_add(max_id, offset)
    )


def with_dense_ids(
    rows: DataFrame,
    column: str,
    order: Sequence[Column | str],
    cleanup: ExitStack | None = None,
) -> DataFrame:
    """Add consecutive ids from 0 in the given order, without moving all rows to a single partition.

    Rows are sorted globally and materialized with their position in each partition, then offset by the row count
    of the preceding partitions. The source partition id breaks ties, so large runs of equal rows are also split.
    The materialized data is deleted when `cleanup` closes.
    """
    sorted_df = (
        rows.withColumn("_source", F.spark_partition_id())
        .orderBy(*order, "_source")
        .drop("_source")
    )
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), cleanup
    )
    partition, position = _partition_and_position("_place")
    row_counts = dict(indexed_df.groupBy(partition).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
    ]
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[partition]
    return indexed_df.select((offset + position).alias(column), *rows.columns)


def _partition_and_position(id_col: str) -> tuple[Column, Column]:
    return F.shiftright(id_col, _POSITION_BITS).cast("int"), F.col(id_col).bitwiseAND(
        (1 << _POSITION_BITS) - 1
    )
