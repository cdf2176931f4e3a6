"""Replay stored tables through a stream to backfill its output tables and state."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.clock import floor_div
from playmart.operators.frames import union_all
from playmart.storage import files
from playmart.storage.warehouse import Warehouse

# Approximate cap on the number of arrival slots (buckets), which bounds the data collected to the driver.
_MAX_SLOTS = 10_000


class _Backlog(NamedTuple):
    """Rows not yet delivered to a stream, with an upper bound on the row count per slot."""

    rows: DataFrame
    sizes: Counter[int]


def replay(
    warehouse: Warehouse,
    name: str,
    tables: Sequence[DataFrame],
    arrival: Column,
    streams: Sequence[Callable[..., StreamingQuery]],
    batches: int = 3,
    batch_rows: int = 500_000_000,
    trigger_bytes: int = 64 << 30,
) -> None:
    """Replay undelivered rows of `tables` through the `start_*` functions, batched by the integer `arrival` column.

    Each batch is published atomically to an inbox directory, which is read as a file stream with the table's schema
    and also records what was delivered. Rerunning with the same `name` therefore resumes an interrupted replay and
    delivers any rows added since, regardless of their arrival value and even if they duplicate a delivered row.

    Rows are split into `batches` batches, or more if one would exceed `batch_rows`. Streams stop after each batch and
    resume from their checkpoints. Each trigger reads at most `trigger_bytes`, even within a single arrival value.
    """
    spark = warehouse.spark
    inboxes = [
        f"{warehouse.location}/_inbox/{name}-{index}" for index in range(len(tables))
    ]
    arrivals = union_all(table.select(arrival.alias("arrival")) for table in tables)
    min_arrival, max_arrival = (
        bound or 0 for bound in arrivals.agg(F.min("arrival"), F.max("arrival")).first()
    )
    slot = floor_div(
        F.coalesce(arrival, F.lit(min_arrival)),
        (max_arrival - min_arrival) // _MAX_SLOTS + 1,
    )
    backlogs = [
        _compute_backlog(table, inbox, slot)
        for table, inbox in zip(tables, inboxes, strict=True)
    ]

    # If there is no backlog, run one empty batch so the streams finish processing previously published files.
    for low, high in _split_into_batches(
        sum((backlog.sizes for backlog in backlogs), Counter()), batches, batch_rows
    ) or [(1, 0)]:
        sources = []
        for backlog, inbox in zip(backlogs, inboxes, strict=True):
            staging_dir = files.ManagedFolder(spark, inbox, "draft-")
            backlog.rows.filter(slot.between(low, high)).write.parquet(staging_dir.path)
            staging_dir.publish_as(
                f"{inbox}/{staging_dir.name.replace('draft', 'batch')}"
            )
            reader = spark.readStream.schema(backlog.rows.schema).option(
                "maxBytesPerTrigger", trigger_bytes
            )
            sources.append(reader.parquet(f"{inbox}/batch-*"))
        _await_queries([start(*sources, warehouse) for start in streams])


def _compute_backlog(table: DataFrame, inbox: str, slot: Column) -> _Backlog:
    """Find undelivered rows using per-slot counts and checksums. Only slots changed since delivery are diffed by row."""

    def compute_fingerprints(df: DataFrame) -> dict[int, tuple]:
        # xxhash64 skips nulls, so include null flags to capture their positions.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
            "decimal(20)"
        )
        slot_stats = df.groupBy(slot).agg(F.count("*"), F.sum(row_hash)).collect()
        return {slot_id: (size, checksum) for slot_id, size, checksum in slot_stats}

    spark = table.sparkSession
    source_stats = compute_fingerprints(table)
    batch_paths = [
        f"{inbox}/{name}"
        for name in files.list_names(spark, inbox)
        if name.startswith("batch-")
    ]
    if not batch_paths:
        return _Backlog(
            table,
            Counter({slot_id: size for slot_id, (size, _) in source_stats.items()}),
        )
    delivered = spark.read.schema(table.schema).parquet(*batch_paths)
    inbox_stats = compute_fingerprints(delivered)
    sizes = Counter(
        {
            slot_id: stats[0]
            for slot_id, stats in source_stats.items()
            if stats != inbox_stats.get(slot_id)
        }
    )
    is_new = slot.isin(*sizes.keys() - inbox_stats.keys())
    is_changed = slot.isin(*sizes.keys() & inbox_stats.keys())
    return _Backlog(
        table.filter(is_new).union(
            table.filter(is_changed).exceptAll(delivered.filter(is_changed))
        ),
        sizes,
    )


def _split_into_batches(
    sizes: Counter[int], batches: int, batch_rows: int
) -> list[tuple[int, int]]:
    """Group slots into batches of roughly equal size and return the inclusive slot range of each."""
    total_rows = sizes.total()
    batches = max(batches, math.ceil(total_rows / batch_rows))
    slot_ranges = {}
    row_offset = 0
    for index, (slot, size) in enumerate(sorted(sizes.items())):
        batch_id = (
            index if len(sizes) <= batches else row_offset * batches // total_rows
        )
        slot_ranges[batch_id], row_offset = (
            slot_ranges.get(batch_id, [slot])[0],
            slot,
        ), row_offset + size
    return list(slot_ranges.values())


def _await_queries(queries: Sequence[StreamingQuery]) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
