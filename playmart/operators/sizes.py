"""Size-based planning helpers. Sizes are estimated from files and only measured for broadcast decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TARGET_TASK_BYTES = 128 << 20
_SMALLEST_TASK_BYTES = 256 << 10

# Multiples of the broadcast threshold: the largest estimate accepted without measuring, and the max uncompressed size.
_TRUSTED, _MOST_UNPACKED = 1 / 8, 16


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size shown by `explain("cost")`. It ignores filters and grouping, so it tends to overestimate."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(rows: DataFrame) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check that the estimated size is within the broadcast threshold and the uncompressed size is not far above it.

    The estimate is in compressed bytes, and repetitive text can be hundreds of times larger uncompressed.
    Inputs that approach the threshold are therefore measured, at the cost of one small scan.
    """
    estimate = estimate_size_bytes(rows)
    threshold = get_broadcast_threshold(rows)
    if estimate > threshold:
        return False
    return (
        estimate <= _TRUSTED * threshold
        or _measure_uncompressed_bytes(rows) <= _MOST_UNPACKED * threshold
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a small input across cores before work that costs far more per row than a shuffle.

    Text compresses so well that a few unsplittable Parquet row groups can take minutes to parse.
    The input is returned unchanged if it fills a task on every core or is already evenly partitioned.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    if not 2 * _SMALLEST_TASK_BYTES <= size_bytes < num_cores * _TARGET_TASK_BYTES:
        return rows
    num_partitions = min(num_cores, size_bytes // _SMALLEST_TASK_BYTES)
    return (
        rows
        if _is_evenly_partitioned(rows, num_partitions)
        else rows.repartition(num_partitions, unique_column)
    )


def _is_evenly_partitioned(rows: DataFrame, num_partitions: int) -> bool:
    """Check that no scan partition has more than twice an even share of the rows. Counting reads no columns."""
    if 2 * len(rows.inputFiles()) < num_partitions:
        return False
    max_rows, total_rows = (
        rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    return not total_rows or max_rows * num_partitions <= 2 * total_rows


def _measure_uncompressed_bytes(rows: DataFrame) -> int:
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return rows.agg(F.sum(F.octet_length(row_json))).first()[0] or 0
