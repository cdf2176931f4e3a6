"""Streaming ETL: load raw log lines into staging, and events into the star schema used by batch jobs and reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.clock import epoch_day
from playmart.functions.nulls import all_not_null
from playmart.functions.pages import is_play
from playmart.operators.frames import distinct_except, union_all
from playmart.operators.ids import with_surrogate_ids
from playmart.operators.joins import skew_join
from playmart.operators.periods import DayRanges
from playmart.plans import star
from playmart.plans.refresh import TIME_QUARANTINE, USERS_QUARANTINE
from playmart.plans.staging import bad_records
from playmart.plans.star import SONG_KEY
from playmart.schemas import (
    PLAY_COLUMNS,
    SONGPLAYS,
    STAGING_EVENTS,
    TIME,
    USERS,
    TableSpec,
    dated,
    define_table,
)
from playmart.sources.parsing import is_valid_record, log_format, parse_records
from playmart.sources.records import from_log_lines
from playmart.storage.tables import IdempotencyKey, Table
from playmart.storage.warehouse import Warehouse
from playmart.streaming.runner import Sink, get_partition_values, start_stream

STREAMED_EVENTS = dated(STAGING_EVENTS).plus(line_id="bigint")
"""The events staging table, extended with the source line ID of each streamed row."""

STREAMED_ERRORS = define_table(
    "streamed_errors",
    "record_id bigint, delivery_id bigint, file_path string, reason string, column_name string, text string",
    primary_key=("record_id",),
)
STREAMED_QUARANTINE = TableSpec("streamed_songplays_set_aside", PLAY_COLUMNS)

CATALOG_ENTRIES = define_table(
    "song_listings",
    "song string, artist string, length double, listed_on date, song_id string",
)
ARRIVAL_DAYS = define_table("play_arrival_days", "arrived_on date, day bigint")
LATE_MATCHES = define_table(
    "late_song_matches",
    """user_id bigint, session_id string, ts bigint, song string, artist string, length double,
    song_id string, waited_days int, arrived_on date, listed_on date, day bigint""",
    primary_key=("user_id", "session_id", "ts", *SONG_KEY),
    partition_by="day",
)


def start_log_ingest(
    log_lines: DataFrame,
    warehouse: Warehouse,
    log_paths: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Stage valid lines and quarantine invalid ones. Unlike in a bulk load, an invalid line does not affect others."""
    parsed = parse_records(from_log_lines(log_lines), log_format(log_paths))
    return start_stream(
        parsed, warehouse, _build_staging_sinks(warehouse), interval, name="log_ingest"
    )


def start_songplays(
    events: DataFrame,
    warehouse: Warehouse,
    catalog: DataFrame,
    history: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated (play, catalog song) pairs to the fact table, skipping plays already in `history`.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Each batch
    is instead deduplicated against the fact table itself, reading only the days present in the batch.
    """
    return start_stream(
        events.filter(is_play()),
        warehouse,
        _build_fact_sinks(catalog, history),
        interval,
    )


def start_etl(
    log_lines: DataFrame,
    warehouse: Warehouse,
    log_paths: Sequence[str],
    catalog: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each batch of raw lines into staging, then into the fact table and the user and time dimensions.

    Each user gets one row per distinct combination of attributes. Rows with a null key are quarantined.
    """

    def append_users(
        table: Table, events: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        table.append(
            star.users(events.filter(F.isnotnull("user_id"))).subtract(table.read()),
            idempotency_key,
        )

    def append_timestamps(
        table: Table, events: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        table.append(
            star.time(events.filter(F.isnotnull("ts")), table.read()), idempotency_key
        )

    def build_quarantine_sink(has_null_key: Column) -> Sink:
        return lambda table, events, idempotency_key: table.append(
            events.filter(has_null_key), idempotency_key
        )

    def with_valid_filter(sink: Sink) -> Sink:
        return lambda table, lines, idempotency_key: sink(
            table, lines.filter(is_valid_record()), idempotency_key
        )

    star_sinks = [
        *_build_fact_sinks(catalog, history=None),
        (USERS, append_users),
        (USERS_QUARANTINE, build_quarantine_sink(is_play() & F.isnull("user_id"))),
        (TIME, append_timestamps),
        (TIME_QUARANTINE, build_quarantine_sink(F.isnull("ts"))),
    ]
    sinks = _build_staging_sinks(warehouse) + [
        (spec, with_valid_filter(sink)) for spec, sink in star_sinks
    ]
    parsed = parse_records(from_log_lines(log_lines), log_format(log_paths))
    return start_stream(parsed, warehouse, sinks, interval, name="etl")


def start_late_matches(
    events: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    wait_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Match each distinct play to its song's earliest catalog entry, if that arrives at most `wait_days` later.

    Plays are written immediately and updated when their catalog entry arrives, so neither stream blocks the other.
    `ARRIVAL_DAYS` is used for partition pruning: it identifies the days with plays that a new entry can still match.
    """
    play_key = LATE_MATCHES.primary_key
    catalog_entry = F.struct("listed_on", "song_id")
    within_wait_period = F.datediff("first.listed_on", "arrived_on") <= wait_days

    def get_earliest_entries(songs: DataFrame) -> DataFrame:
        return (
            songs.filter(F.isnotnull("listed_on"))
            .groupBy(*SONG_KEY)
            .agg(F.min(catalog_entry).alias("first"))
        )

    def append_entries(
        table: Table, batch: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        table.append(
            get_earliest_entries(batch).select(*SONG_KEY, "first.*"), idempotency_key
        )

    def merge_arrival_days(
        table: Table, batch: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        table.replace(
            batch.select(*ARRIVAL_DAYS.names).dropna().union(table.read()).distinct(),
            idempotency_key,
        )

    def upsert_matches(
        table: Table, batch: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        incoming_plays = batch.filter(F.isnotnull("arrived_on"))
        is_recent = F.col("arrived_on") >= F.lit(
            batch.agg(F.date_sub(F.min("listed_on"), wait_days)).first()[0]
        )
        candidates = table.read(
            get_partition_values(
                table, warehouse.table(ARRIVAL_DAYS).read().filter(is_recent)
            )
        )
        plays_to_update = skew_join(
            candidates.filter(is_recent), get_earliest_entries(batch), SONG_KEY
        ).filter(
            within_wait_period
            & (F.isnull("song_id") | (F.col("first") < catalog_entry))
        )
        affected_days = get_partition_values(table, incoming_plays, plays_to_update)
        combined_plays = union_all([incoming_plays, table.read(affected_days)])
        plays = combined_plays.groupBy(*play_key, "day").agg(
            F.min("arrived_on").alias("arrived_on")
        )
        matching_entries = skew_join(
            warehouse.table(CATALOG_ENTRIES).read(),
            combined_plays,
            SONG_KEY,
            "left_semi",
        )
        matches = (
            skew_join(
                plays,
                get_earliest_entries(matching_entries),
                SONG_KEY,
                "left",
                profile=combined_plays,
            )
            .withColumn("first", F.when(within_wait_period, F.col("first")))
            .select(*plays.columns, "first.*")
            .withColumn(
                "waited_days",
                F.datediff("listed_on", F.least("arrived_on", "listed_on")),
            )
        )
        table.replace(matches, idempotency_key, partitions=affected_days)

    new_plays = events.filter(is_play() & all_not_null(*play_key)).select(
        *play_key, F.col("load_date").alias("arrived_on"), epoch_day("ts").alias("day")
    )
    new_songs = star.select_with_song_key(
        catalog, "song_id", "load_date AS listed_on"
    ).filter(all_not_null("song_id", *SONG_KEY))
    sinks = [
        (CATALOG_ENTRIES, append_entries),
        (ARRIVAL_DAYS, merge_arrival_days),
        (LATE_MATCHES, upsert_matches),
    ]
    return start_stream(union_all([new_plays, new_songs]), warehouse, sinks, interval)


def _build_staging_sinks(warehouse: Warehouse) -> list[tuple[TableSpec, Sink]]:
    def stage_valid_records(
        table: Table, lines: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        audit_columns = {
            "line_id": F.col("record_id"),
            "load_date": F.lit(datetime.now(UTC).date()),
        }
        table.append(
            lines.filter(is_valid_record()).withColumns(audit_columns), idempotency_key
        )

    def quarantine_invalid_records(
        table: Table, lines: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        table.append(bad_records(lines), idempotency_key)

    warehouse.ensure(STAGING_EVENTS)
    return [
        (STREAMED_EVENTS, stage_valid_records),
        (STREAMED_ERRORS, quarantine_invalid_records),
    ]


def _build_fact_sinks(
    catalog: DataFrame, history: DataFrame | None
) -> list[tuple[TableSpec, Sink]]:
    has_key = all_not_null("ts", "user_id", "session_id")

    def append_new_plays(
        table: Table, events: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        valid_plays = events.filter(is_play() & has_key)
        existing = table.read()
        existing_in_range = existing.filter(
            DayRanges.of("ts", valid_plays).hold("start_time")
        ).select(*PLAY_COLUMNS)
        new_plays = distinct_except(
            star.songplays(valid_plays, catalog, history), existing_in_range
        )
        table.append(
            with_surrogate_ids(new_plays, "songplay_id", existing), idempotency_key
        )

    def quarantine_null_keys(
        table: Table, events: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        table.append(star.songplays(events.filter(~has_key), catalog), idempotency_key)

    return [(SONGPLAYS, append_new_plays), (STREAMED_QUARANTINE, quarantine_null_keys)]
