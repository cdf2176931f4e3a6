"""Entry points for the load jobs.

Each job reads its inputs from `data_dir` (see `Dataset`) and writes to the warehouse at `location`, by default a
new one in shared scratch storage. Inputs are never modified: a job that appends to a table works on a copy.
"""

from __future__ import annotations

import logging
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.concurrency import run_concurrently
from playmart.operators.frames import union_all
from playmart.plans import refresh
from playmart.plans.etl import (
    StepResult,
    commit_insert,
    load_star_schema,
    insert_new_rows,
    prepare_insert,
    run_etl,
)
from playmart.plans.inventory import (
    describe_tables,
    compute_table_metrics,
    count_table_rows,
    summarize_run,
)
from playmart.plans.staging import stage_sources
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    TableSpec,
    dated,
)
from playmart.sources.datasets import Dataset
from playmart.storage.tables import MissingValueError, WriteResult
from playmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def reset_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Drop and recreate the seven tables of a populated warehouse, and return their column metadata.

    Missing tables are first written as physical copies of the inputs; the reset then deletes the copied files.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)

    def copy_table(spec: TableSpec) -> None:
        source_df = data.read(spec)
        warehouse.ensure(spec)
        # Skip the NOT NULL checks: nulls in the existing data must not block a reset.
        warehouse.table(
            replace(dated(spec) if spec in STAGING_TABLES else spec, required=())
        ).append(source_df)

    run_concurrently(
        spark,
        [
            partial(copy_table, spec)
            for spec in WAREHOUSE_TABLES
            if not warehouse.table(spec).exists
        ],
    )
    warehouse.reset()
    return describe_tables(warehouse)


def load_staging_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage the activity logs using their JSON path mapping, rejecting any delivery with an invalid line."""
    (load,) = stage_sources(
        Warehouse(spark, location), [Dataset(spark, data_dir).raw_logs]
    )
    return load.staged.rows.drop("load_date")


def load_staging_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage the song files by field name, truncating long strings and skipping invalid files within the error limit."""
    (load,) = stage_sources(
        Warehouse(spark, location), [Dataset(spark, data_dir).raw_songs]
    )
    return load.staged.rows.drop("load_date")


def load_staging_both(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append logs, then songs, to populated staging tables, and return load statistics per delivery."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(location, *STAGING_TABLES)
    reports = []
    for load in stage_sources(warehouse, data.sources):
        count_df = warehouse.table(load.staged.spec).read().agg(F.count("*"))
        reports.append(
            load.deliveries.rows.drop("checked_at").withColumn(
                "table_rows", count_df.scalar()
            )
        )
    return union_all(reports)


def insert_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new plays to the fact table. If the insert is rejected, return them with null ids and `stored` false."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(location, SONGPLAYS)
    staged = data.staged
    table = warehouse.table(SONGPLAYS)
    write = prepare_insert(table, staged)
    if write.null_rows:
        logger.error("insert refused: %s", MissingValueError(write))
        table.abandon(write)
        return write.rows.withColumns(
            {"songplay_id": F.lit(None).cast("bigint"), "stored": F.lit(False)}
        )
    return commit_insert(warehouse, table, write, staged).rows.withColumn(
        "stored", F.lit(True)
    )


def insert_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new users who played a song to the user dimension, and return the inserted rows."""
    return _insert_dimension(Dataset(spark, data_dir), USERS, location)


def insert_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new staged songs to the song dimension, and return the inserted rows."""
    return _insert_dimension(Dataset(spark, data_dir), SONGS, location)


def insert_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new staged artists to the artist dimension, and return the inserted rows."""
    return _insert_dimension(Dataset(spark, data_dir), ARTISTS, location)


def insert_time(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new event timestamps to the time dimension, and return the inserted rows."""
    return _insert_dimension(Dataset(spark, data_dir), TIME, location)


def etl_full_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Reset, stage the raw JSON and load the star schema. Report status, row count and distinct keys per table."""
    warehouse = Warehouse(spark, location)
    return summarize_run(
        warehouse, run_etl(warehouse, Dataset(spark, data_dir).sources, reset=True)
    )


def etl_incremental_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the five incremental inserts on a populated warehouse, and report row counts before and after."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(location, *STAR_TABLES)
    before_df = count_table_rows(warehouse, "rows_before", STAR_TABLES)
    after_df = union_all(
        compute_table_metrics(
            warehouse,
            result.table,
            status=F.lit(result.status),
            rows_after=F.count("*"),
        )
        for result in load_star_schema(warehouse, staged=data.staged)
    )
    rows_added = (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    return before_df.join(after_df, "table_name").select(
        "table_name", "status", "rows_before", rows_added, "rows_after"
    )


def etl_second_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the same input twice and count rows after each run: staging doubles, the star schema is unchanged."""
    warehouse = Warehouse(spark, location)
    sources = Dataset(spark, data_dir).sources
    run_etl(warehouse, sources, reset=True)
    first_counts_df = count_table_rows(warehouse, "rows_first")
    run_etl(warehouse, sources)
    return first_counts_df.join(
        count_table_rows(warehouse, "rows_second"), "table_name"
    )


def etl_restart_after_stop(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Test failure recovery on the storage at `location`, and report the committed row counts after each attempt.

    A failure is injected into a full run after the fact table files are written but before they are committed.
    The run is resumed, fails in the same way at the song dimension, and is then resumed to completion.
    """
    warehouse = Warehouse(spark, location)
    sources = Dataset(spark, data_dir).sources
    with suppress(_SimulatedFailure):
        run_etl(_inject_failure_before(warehouse, SONGPLAYS), sources, reset=True)
    first_counts_df = count_table_rows(warehouse, "rows_first_stop")
    with suppress(_SimulatedFailure):
        run_etl(
            _inject_failure_before(warehouse, SONGS), sources, reset=True, resume=True
        )
    second_counts_df = count_table_rows(warehouse, "rows_second_stop")
    run_etl(warehouse, sources, reset=True, resume=True)
    return first_counts_df.join(second_counts_df, "table_name").join(
        count_table_rows(warehouse, "rows_final"), "table_name"
    )


def etl_competing_runs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Test concurrent writes on shared storage: two runs load every star schema table from the same staged data.

    One run is paused after reading all five tables, just before it commits, while another runs to completion.
    The paused run detects the write conflict from storage alone and inserts only the rows that are still new.
    """
    warehouse = Warehouse(spark, location)
    first_results = []
    warehouse.reset()
    stage_sources(warehouse, Dataset(spark, data_dir).sources)

    def run_competing_load_once(_: WriteResult | None = None) -> None:
        if not first_results:
            first_results.extend(load_star_schema(Warehouse(spark, warehouse.location)))

    second_results = load_star_schema(
        Warehouse(spark, warehouse.location, audit=run_competing_load_once)
    )
    run_competing_load_once()

    def get_inserted_count(results: list[StepResult]) -> Column:
        counts = [
            item
            for step in results
            for item in (step.table.name, step.offered_rows * (step.status == "ok"))
        ]
        return F.create_map(*map(F.lit, counts))[F.col("table_name")].cast("bigint")

    summary_df = summarize_run(warehouse, first_results).withColumns(
        {
            "added_first": get_inserted_count(first_results),
            "added_second": get_inserted_count(second_results),
        }
    )
    return summary_df.select(
        "table_name",
        "status",
        "added_first",
        "added_second",
        "row_count",
        "distinct_keys",
    )


def etl_stop_on_null_key(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load an empty star schema from unvalidated staging, and report the nulls that fail or would fail each insert."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    return union_all(
        compute_table_metrics(
            warehouse,
            result.table,
            status=F.lit(result.status),
            offered_rows=F.lit(result.offered_rows).cast("bigint"),
            null_rows=F.lit(result.null_rows).cast("bigint"),
            stored_rows=F.count("*"),
        )
        for result in load_star_schema(warehouse, staged=data.staged)
    )


def rebuild_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the fact table from staging, assigning deterministic, consecutive ids."""
    data = Dataset(spark, data_dir)
    return refresh.refresh_songplays(
        Warehouse(spark, location), data.events, data.catalog
    )


def rebuild_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the user dimension from staging, quarantining plays with a null user id."""
    return refresh.refresh_users(
        Warehouse(spark, location), Dataset(spark, data_dir).events
    )


def rebuild_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the song dimension from staging, quarantining catalog rows with a null song id."""
    return refresh.refresh_songs(
        Warehouse(spark, location), Dataset(spark, data_dir).catalog
    )


def rebuild_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the artist dimension from staging, quarantining catalog rows with a null artist id."""
    return refresh.refresh_artists(
        Warehouse(spark, location), Dataset(spark, data_dir).catalog
    )


def rebuild_time(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the time dimension from staging, quarantining events with a null timestamp."""
    return refresh.refresh_time(
        Warehouse(spark, location), Dataset(spark, data_dir).events
    )


def backfill_songplays_by_day(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill the fact table as daily runs would have built it, based on the load dates of events and songs."""
    data = Dataset(spark, data_dir)
    return refresh.backfill_songplays(
        Warehouse(spark, location), data.events, data.catalog
    ).drop("songplay_id")


def _insert_dimension(
    data: Dataset, spec: TableSpec, location: str | None
) -> DataFrame:
    warehouse = data.warehouse(location, spec)
    try:
        return insert_new_rows(warehouse, spec, data.staged).rows
    except MissingValueError as error:
        logger.error("insert refused: %s", error)
        return warehouse.table(spec).read().limit(0)


class _SimulatedFailure(Exception):
    """Raised to interrupt a run when testing failure recovery."""


def _inject_failure_before(warehouse: Warehouse, target_spec: TableSpec) -> Warehouse:
    def fail_before_commit(write: WriteResult) -> None:
        if write.spec == target_spec:
            raise _SimulatedFailure(target_spec.name)

    return Warehouse(warehouse.spark, warehouse.location, audit=fail_before_commit)
