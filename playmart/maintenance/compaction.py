"""Remove duplicates that append-only loads leave in staging and propagate to the fact table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.skew import transform_by_group_size, get_sample_fraction
from playmart.schemas import PLAY_COLUMNS, SONGPLAYS, TableSpec, dated
from playmart.storage.warehouse import Warehouse

_ROWS_PER_TASK = 200_000


def deduplicate_staging(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Rewrite a staging table without duplicates, keeping each row's earliest load date."""
    return _deduplicate_table(warehouse, dated(spec), spec.names, "load_date")


def deduplicate_fact(warehouse: Warehouse) -> DataFrame:
    """Rewrite the fact table, deduplicating rows that differ only by id and keeping the smallest id.

    Inserts preserve duplicates that are already in staging, which makes every report double-count those plays.
    """
    return _deduplicate_table(warehouse, SONGPLAYS, list(PLAY_COLUMNS), "songplay_id")


def _deduplicate_table(
    warehouse: Warehouse, spec: TableSpec, dedup_cols: list[str], order_col: str
) -> DataFrame:
    """Deduplicate a table, storing each row's original count in `copies`. Readers see the old table until commit.

    Map-side aggregation would hold a whole decompressed file in memory, so rows are repartitioned first, with the
    partition count based on the row count. Only heavily duplicated rows are aggregated before the shuffle.
    """
    table = warehouse.table(spec.plus(copies="bigint"))
    # Spark normalizes doubles in grouping keys, so partitioning by the columns themselves would add a second shuffle.
    rows = table.read().withColumn("_hash", F.xxhash64(*dedup_cols))
    num_partitions = max(
        warehouse.spark.sparkContext.defaultParallelism,
        math.ceil(rows.count() / _ROWS_PER_TASK),
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("_hash", *dedup_cols).agg(
            F.min(order_col).alias(order_col), F.count("*").alias("copies")
        )

    def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
        return deduplicate(df.repartition(num_partitions, "_hash"))

    return table.replace(
        transform_by_group_size(
            rows,
            dedup_cols,
            repartition_and_deduplicate,
            deduplicate,
            _find_skewed_hashes(rows),
        )
    ).rows


def _find_skewed_hashes(rows: DataFrame) -> list[int]:
    """Find hashes with too many rows for one task. Duplicates compress very well, so small files are sampled too."""
    fraction = get_sample_fraction(rows)
    sample_counts = (
        rows.select("_hash").sample(fraction, seed=0).groupBy("_hash").count()
    )
    return [
        row_hash
        for row_hash, _ in sample_counts.filter(
            F.col("count") > fraction * _ROWS_PER_TASK
        ).collect()
    ]
