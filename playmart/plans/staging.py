"""Bulk loads of raw JSON into the staging tables, with an error limit per delivery."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.concurrency import run_concurrently
from playmart.operators.joins import skew_join
from playmart.schemas import TableSpec, dated, define_table
from playmart.sources.parsing import (
    Source,
    is_invalid_record,
    is_valid_record,
    parse_records,
)
from playmart.storage.scratch import ScratchTable
from playmart.storage.tables import IdempotencyKey, WriteResult
from playmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_DELIVERIES = define_table(
    "load_deliveries",
    """checked_at timestamp, table_name string, delivery_id bigint, files bigint, records bigint,
    bad_records bigint, accepted boolean, rows_loaded bigint""",
)
"""Audit table of validation results, with one row per delivery and load attempt."""

LOAD_ERRORS = define_table(
    "load_errors",
    """checked_at timestamp, table_name string, record_id bigint, delivery_id bigint, file_path string,
    reason string, column_name string, text string""",
)
"""Quarantine table of invalid records and their raw text, whether or not their delivery was accepted."""


class RejectedDeliveryError(ValueError):
    """Raised when a delivery reaches the error limit in a strict load. No rows from that source are staged."""


@dataclass(frozen=True)
class StagingLoad:
    """The writes for one source: to its staging table, `LOAD_DELIVERIES` and `LOAD_ERRORS`."""

    staged: WriteResult
    deliveries: WriteResult
    errors: WriteResult
    refused_deliveries: int

    def discard(self) -> None:
        for write in (self.staged, self.deliveries, self.errors):
            write.discard()


def stage_sources(
    warehouse: Warehouse,
    sources: Sequence[Source],
    idempotency_key: IdempotencyKey | None = None,
    strict: bool = False,
    load_date: date | None = None,
) -> list[StagingLoad]:
    """Append the valid records of all accepted deliveries to the staging tables. `load_date` defaults to today (UTC).

    Sources are read concurrently and then committed sequentially, in the order given. A rejected delivery
    stages no rows and does not block the others, unless the load is `strict`.
    """
    loads = run_concurrently(
        warehouse.spark,
        [partial(_prepare_load, warehouse, source, load_date) for source in sources],
    )
    for index, (source, load) in enumerate(zip(sources, loads, strict=True)):
        spec = source.form.table
        warehouse.ensure(LOAD_ERRORS).commit(load.errors)
        warehouse.ensure(LOAD_DELIVERIES).commit(load.deliveries)
        error_summary = f"{spec.name}: {load.errors.count} bad records, {load.refused_deliveries} deliveries refused"
        if strict and load.refused_deliveries:
            load.staged.discard()
            for pending_load in loads[index + 1 :]:
                pending_load.discard()
            raise RejectedDeliveryError(
                f"{error_summary}; see the table {LOAD_ERRORS.name}"
            )
        if load.errors.count:
            logger.warning(error_summary)
        warehouse.ensure(spec).commit(load.staged, idempotency_key)
        logger.info("%s: %d rows staged", spec.name, load.staged.count)
    return loads


def validate_deliveries(parsed_df: DataFrame, error_limit: int) -> DataFrame:
    """Count files, records and errors per delivery, and accept deliveries with fewer than `error_limit` errors."""
    is_accepted = F.col("bad_records") < error_limit
    return (
        parsed_df.groupBy("delivery_id")
        .agg(
            F.count_distinct("file_path").alias("files"),
            F.count_if(is_valid_record() | is_invalid_record()).alias("records"),
            F.count_if(is_invalid_record()).alias("bad_records"),
        )
        .withColumn("accepted", is_accepted)
        .withColumn(
            "rows_loaded",
            F.when(is_accepted, F.col("records") - F.col("bad_records")).otherwise(0),
        )
    )


def bad_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records with their source file, rejection reason, failing column and raw text."""
    return parsed_df.filter(is_invalid_record()).select(
        "record_id",
        "delivery_id",
        "file_path",
        F.col("verdict").alias("reason"),
        "column_name",
        "text",
    )


def _prepare_load(
    warehouse: Warehouse, source: Source, load_date: date | None
) -> StagingLoad:
    """Prepare the uncommitted writes for one source.

    The JSON is parsed once into a scratch table, so validation and writes read only the columns they need.
    """
    raw_df, source_format = source
    now = datetime.now(UTC)
    load_date_col = F.lit(load_date or now.date())

    def prepare_audit_write(spec: TableSpec, entries_df: DataFrame) -> WriteResult:
        audit_columns = {
            "checked_at": F.lit(now),
            "table_name": F.lit(source_format.table.name),
        }
        return warehouse.table(spec).prepare(entries_df.withColumns(audit_columns))

    with ScratchTable(parse_records(raw_df, source_format)) as parsed:
        deliveries = prepare_audit_write(
            LOAD_DELIVERIES, validate_deliveries(parsed.rows, source_format.error_limit)
        )
        rejected_df = deliveries.rows.filter("NOT accepted")
        accepted_df = skew_join(
            parsed.rows.filter(is_valid_record()),
            rejected_df,
            ["delivery_id"],
            "left_anti",
        )
        actions = [
            lambda: warehouse.table(dated(source_format.table)).prepare(
                accepted_df.withColumn("load_date", load_date_col)
            ),
            lambda: prepare_audit_write(LOAD_ERRORS, bad_records(parsed.rows)),
            rejected_df.count,
        ]
        staged, errors, rejected_count = run_concurrently(warehouse.spark, actions)
    return StagingLoad(staged, deliveries, errors, rejected_count)
