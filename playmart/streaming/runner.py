"""Shared streaming utilities for exactly-once writes to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.frames import union_all
from playmart.schemas import TableSpec
from playmart.storage.scratch import ScratchTable
from playmart.storage.tables import IdempotencyKey, Table
from playmart.storage.warehouse import Warehouse

Sink = Callable[[Table, DataFrame, IdempotencyKey], object]
"""Writes one micro-batch to one table, in a single commit tagged with the idempotency key."""

# Keep state in RocksDB rather than on the JVM heap, unless the session is configured otherwise.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    sinks: Sequence[tuple[TableSpec, Sink]],
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch of new or updated `rows` to the sinks in order. `name` defaults to the first table name.

    On restart, Spark reruns the batch that was in progress. Each table records its last committed batch, so
    tables that already committed it are skipped. Files replaced by a batch are not vacuumed until the next
    batch starts, which gives concurrent readers until then to finish.
    """
    name = name or sinks[0][0].name
    for spec, _ in sinks:
        warehouse.ensure(spec)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so include the query ID to keep idempotency keys unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        idempotency_key = IdempotencyKey(f"stream:{name}:{query_id}", batch_id)
        # Materialize the batch: stateful operators must run exactly once, however often the sinks read it.
        with ScratchTable(batch, size=F.count("*")) as materialized:
            for spec, sink in sinks:
                table = warehouse.table(spec)
                if materialized.metrics["size"] and not table.has(idempotency_key):
                    table.reclaim()
                    sink(table, materialized.rows, idempotency_key)

    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(rows.sparkSession):
        return writer.start(checkpointLocation=f"{warehouse.location}/_streams/{name}")


def append(table: Table, rows: DataFrame, mark: IdempotencyKey) -> None:
    table.append(rows, mark)


def upsert(table: Table, rows: DataFrame, mark: IdempotencyKey) -> None:
    """Upsert rows by primary key. The primary key must also determine each row's partition."""
    affected_partitions = get_partition_values(table, rows)
    unchanged_rows = table.read(affected_partitions).join(
        rows, list(table.spec.primary_key), "left_anti"
    )
    table.replace(
        unchanged_rows.unionByName(rows), mark, partitions=affected_partitions
    )


def get_partition_values(table: Table, *dfs: DataFrame) -> set[int | None]:
    """Return the distinct values of the table's partition column across the given DataFrames."""
    values = union_all(df.select(table.spec.partition_by) for df in dfs)
    return {value for (value,) in values.distinct().collect()}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults. A query copies the session config on start, so it is safe to restore."""
    missing_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
