"""Streaming jobs that replay historical data in micro-batches and return the resulting table.

See `playmart.plans.jobs` for `data_dir` and `location`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.plans import refresh
from playmart.plans.etl import StepResult
from playmart.plans.inventory import summarize_run
from playmart.plans.staging import stage_sources
from playmart.plans.star import SONG_KEY
from playmart.schemas import (
    LOG_LINES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from playmart.sources.datasets import Dataset
from playmart.storage.tables import IdempotencyKey
from playmart.storage.warehouse import Warehouse
from playmart.streaming import charts, loading, users
from playmart.streaming.replay import replay


def stream_log_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream activity logs into staging, quarantining invalid lines instead of rejecting their deliveries."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    start_query = partial(loading.start_log_ingest, log_paths=data.log_paths)
    replay(
        warehouse, "log_ingest", [data.read(LOG_LINES)], F.col("line_id"), [start_query]
    )
    staged_events = warehouse.table(loading.STREAMED_EVENTS).read()
    return staged_events.filter(F.isnotnull("line_id")).select(
        "line_id", *STAGING_EVENTS.names
    )


def stream_etl_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load songs once, stream raw log lines through staging into the star schema, and return row counts per table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    idempotency_key = IdempotencyKey("stream catalog", 0)
    if not warehouse.table(STAGING_SONGS).has(idempotency_key):
        stage_sources(warehouse, [data.raw_songs], idempotency_key)
    catalog = warehouse.table(STAGING_SONGS).read()
    refresh.refresh_songs(warehouse, catalog)
    refresh.refresh_artists(warehouse, catalog)
    start_query = partial(loading.start_etl, log_paths=data.log_paths, catalog=catalog)
    replay(warehouse, "etl", [data.read(LOG_LINES)], F.col("line_id"), [start_query])
    summary = summarize_run(
        warehouse, map(StepResult, (*WAREHOUSE_TABLES, loading.STREAMED_ERRORS))
    ).drop("status")
    return summary.replace(loading.STREAMED_ERRORS.name, "quarantine", "table_name")


def stream_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream events into the fact table, deduplicating redelivered plays, and return the new rows."""
    data = Dataset(spark, data_dir)
    events = _select_event_columns(
        data, "session_id", "level", "location", "user_agent", *SONG_KEY
    )
    history = data.songplays
    start_query = partial(
        loading.start_songplays, catalog=data.catalog, history=history
    )
    songplays = _replay_loads(
        data.warehouse(location, SONGPLAYS).location, SONGPLAYS, [events], [start_query]
    )
    max_existing_id = history.agg(F.coalesce(F.max("songplay_id"), F.lit(-1))).scalar()
    return songplays.filter(F.col("songplay_id") > max_existing_id).drop("songplay_id")


def stream_late_song_match(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join the play stream to the catalog stream, allowing songs to arrive up to seven days late."""
    data = Dataset(spark, data_dir)
    source_dfs = [_select_event_columns(data, "session_id", *SONG_KEY), data.catalog]
    matches = _replay_loads(
        location, loading.LATE_MATCHES, source_dfs, [loading.start_late_matches]
    )
    return matches.drop("arrived_on", "listed_on")


def stream_user_state(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Track each user's current level and last activity, handling out-of-order events."""
    events = _select_event_columns(Dataset(spark, data_dir), "level")
    return _replay_loads(location, users.USER_STATE, [events], [users.start_user_state])


def stream_user_visits(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize each user's events into visits, merging visits when a late event closes the gap between them."""
    events = _select_event_columns(Dataset(spark, data_dir))
    return _replay_loads(
        location, users.USER_VISITS, [events], [users.start_user_visits]
    )


def stream_plays_after_upgrade(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Track users' plays in the hour after they upgrade."""
    events = _select_event_columns(Dataset(spark, data_dir))
    return _replay_loads(
        location, users.PLAYS_AFTER_UPGRADE, [events], [users.start_plays_after_upgrade]
    )


def stream_hourly_plays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count plays and listeners per hour and level, routing plays over three days late to a separate table."""
    events = _select_event_columns(Dataset(spark, data_dir), "session_id", "level")
    query_factories = [charts.start_hourly_plays, charts.start_too_late_plays]
    return _replay_loads(location, charts.HOURLY_PLAYS, [events], query_factories)


def stream_trending_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rank the top five songs by distinct listeners in sliding 24-hour windows."""
    events = _select_event_columns(Dataset(spark, data_dir), "artist", "song")
    return _replay_loads(
        location, charts.TRENDING_SONGS, [events], [charts.start_trending_songs]
    )


def _select_event_columns(data: Dataset, *columns: str) -> DataFrame:
    """Select the common event columns plus `columns`, so a stream receives only what it uses."""
    return data.events.select("load_date", "page", "user_id", "ts", *columns)


def _replay_loads(
    location: str | None,
    output_spec: TableSpec,
    source_dfs: Sequence[DataFrame],
    query_factories: Sequence[Callable[..., StreamingQuery]],
) -> DataFrame:
    warehouse = Warehouse(source_dfs[0].sparkSession, location)
    replay(
        warehouse,
        output_spec.name,
        source_dfs,
        F.unix_date("load_date"),
        query_factories,
    )
    table = warehouse.table(output_spec)
    table.reclaim()
    return table.read().select(
        *(name for name in output_spec.names if name != output_spec.partition_by)
    )
