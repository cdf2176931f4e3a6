"""ETL orchestration: stage both sources, then load the fact table and the four dimensions.

Each table commits independently and records the run that wrote it. An interrupted run can therefore be
resumed from warehouse state alone, without repeating completed steps.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.nulls import all_not_null
from playmart.functions.pages import is_play
from playmart.maintenance.gaps import replace_inferred_members
from playmart.operators.concurrency import run_concurrently
from playmart.operators.ids import with_surrogate_ids
from playmart.operators.joins import skew_join
from playmart.plans.staging import stage_sources
from playmart.plans.star import SONG_KEY, StagingData, select_with_song_key
from playmart.schemas import (
    SONGPLAYS,
    STAGING_TABLES,
    STAR_TABLES,
    PENDING_PLAYS,
    TableSpec,
    dated,
)
from playmart.sources.parsing import Source
from playmart.storage.tables import (
    ConcurrentWriteError,
    IdempotencyKey,
    MissingValueError,
    Table,
    WriteResult,
)
from playmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepResult:
    """Status and input counts for one table's load step. A previously completed step reports zero rows."""

    table: TableSpec
    status: Literal["ok", "failed", "skipped"] = "ok"
    offered_rows: int = 0
    null_rows: int = 0
    null_columns: Sequence[str] = ()
    refused_deliveries: int = 0


def run_etl(
    warehouse: Warehouse,
    sources: Sequence[Source],
    *,
    reset: bool = False,
    resume: bool = False,
    strict: bool = False,
    since: date | None = None,
) -> list[StepResult]:
    """Load raw logs and songs through staging into the star schema.

    Without `reset`, new records are appended to staging and missing rows to the star schema. `resume` continues
    the warehouse's latest run instead of starting a new one. `strict` aborts the run if a delivery is rejected.
    See `load_star_schema` for `since`.
    """
    run_key = warehouse.open_run(resume)
    pending_sources = [
        source
        for source in sources
        if not warehouse.table(source.form.table).has(run_key)
    ]
    if reset and len(pending_sources) == len(sources):
        warehouse.reset()
    counts = {
        load.staged.spec.name: {
            "offered_rows": load.staged.count,
            "refused_deliveries": load.refused_deliveries,
        }
        for load in stage_sources(warehouse, pending_sources, run_key, strict)
    }
    staging_results = [
        StepResult(spec, **counts.get(spec.name, {})) for spec in STAGING_TABLES
    ]
    return staging_results + load_star_schema(warehouse, run_key, since)


def load_star_schema(
    warehouse: Warehouse,
    run_key: IdempotencyKey | None = None,
    since: date | None = None,
    staged: StagingData | None = None,
) -> list[StepResult]:
    """Load the five star schema tables from staging, starting with the fact table.

    Each insert reads only its target table and staging (the warehouse's, unless `staged` is given), so all five
    are prepared concurrently and then committed in order. A rejected insert stops the run without rolling back
    earlier commits. An insert that conflicts with another run is recomputed, so the table ends up as if the
    runs had executed serially.

    Staging grows over time. `since` is a watermark: earlier runs must have processed everything staged before
    that date. Of those older events, only plays with no matching song yet are read, so the cost of a daily run
    scales with recent data.
    """
    staged = staged or read_staging(warehouse, since)
    tables = [
        table for table in map(warehouse.ensure, STAR_TABLES) if not table.has(run_key)
    ]
    writes = run_concurrently(
        warehouse.spark, [partial(prepare_insert, table, staged) for table in tables]
    )

    results = {spec.name: StepResult(spec) for spec in STAR_TABLES}
    status = "ok"
    for table, write in zip(tables, writes, strict=True):
        if status == "ok":
            try:
                write = commit_insert(warehouse, table, write, staged, run_key)
            except MissingValueError as error:
                logger.error("insert refused: %s", error)
                status = "failed"
        else:
            status = "skipped"
            write.discard()
        results[table.spec.name] = StepResult(
            table.spec, status, write.count, write.null_rows, write.null_columns
        )
    return list(results.values())


def read_staging(warehouse: Warehouse, since: date | None = None) -> StagingData:
    """Read the staging tables. With `since`, keep events staged on or after that date plus older unmatched plays."""
    for spec in STAGING_TABLES:
        warehouse.ensure(spec)
    events, catalog = (warehouse.table(dated(spec)).read() for spec in STAGING_TABLES)
    if since:
        pending_plays = _get_pending_plays(warehouse, events, catalog, since)
        events = events.filter(F.col("load_date") >= since).unionByName(pending_plays)
    return StagingData(events, catalog)


def insert_new_rows(
    warehouse: Warehouse, spec: TableSpec, staged: StagingData | None = None
) -> WriteResult:
    """Append new rows to one star schema table. Raises `MissingValueError` if a required value is missing."""
    table = warehouse.ensure(spec)
    staged = staged or read_staging(warehouse)
    return commit_insert(warehouse, table, prepare_insert(table, staged), staged)


def prepare_insert(table: Table, staged: StagingData) -> WriteResult:
    """Write the rows from staging that are not yet in a star schema table, without committing them."""
    with ExitStack() as scratch:
        new_df = staged.offered_to(
            table.spec, table.read() if table.paths else None, scratch
        )
        if table.spec == SONGPLAYS:
            new_df = with_surrogate_ids(new_df, "songplay_id", table.read())
        return table.prepare(new_df)


def commit_insert(
    warehouse: Warehouse,
    table: Table,
    write: WriteResult,
    staged: StagingData,
    run_key: IdempotencyKey | None = None,
) -> WriteResult:
    """Commit a prepared insert, recomputing and retrying it after each concurrent write conflict."""
    while True:
        try:
            table.commit(write, run_key)
            break
        except ConcurrentWriteError:
            write.discard()
            table = table.reopen()
            write = prepare_insert(table, staged)
    logger.info("%s: %d rows added", table.spec.name, write.count)
    replace_inferred_members(warehouse, table.spec, staged)
    return write


def _get_pending_plays(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame, since: date
) -> DataFrame:
    """Persist and return the plays staged before `since` that match no song staged before that date.

    Events are scanned only for days that have not been checked yet.
    """
    table = warehouse.ensure(PENDING_PLAYS)
    watermark = IdempotencyKey("since", since.toordinal())
    is_older = F.col("load_date") < since
    plays = events.filter(is_older & is_play() & all_not_null(*SONG_KEY))
    last_ordinal = table.last_step(watermark.writer)
    if 0 < last_ordinal <= watermark.step:
        plays = plays.filter(
            F.col("load_date") >= date.fromordinal(last_ordinal)
        ).unionByName(table.read())
    return table.replace(
        skew_join(
            plays, select_with_song_key(catalog.filter(is_older)), SONG_KEY, "left_anti"
        ),
        watermark,
    ).rows
