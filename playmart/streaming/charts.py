"""Streaming counts of distinct plays and listeners over event-time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.clock import DAY, HOUR, epoch_day, floor_to, utc_day
from playmart.functions.nulls import all_not_null
from playmart.functions.pages import is_play
from playmart.operators.periods import DayRanges
from playmart.operators.ranking import top_n_per_group
from playmart.schemas import define_table
from playmart.storage.tables import IdempotencyKey, Table
from playmart.storage.warehouse import Warehouse
from playmart.streaming.runner import append, get_partition_values, start_stream

GRACE_DAYS = 3
_WINDOW_SLIDE = 6 * HOUR

HOURLY_PLAYS = define_table(
    "hourly_plays",
    "hour_start bigint, level string, plays bigint, listeners bigint",
    primary_key=("hour_start", "level"),
)
HOURLY_PLAY_EVENTS = define_table(
    "hourly_sightings",
    "hour_start bigint, level string, user_id bigint, session_id string, ts bigint, day bigint",
    partition_by="day",
)
TOO_LATE_PLAYS = define_table(
    "hourly_plays_too_late",
    "user_id bigint, session_id string, ts bigint, level string, load_date date",
)

LISTENS = define_table(
    "trending_listens",
    "slot bigint, user_id bigint, artist string, song string, day bigint",
    partition_by="day",
)
TRENDING_SONGS = define_table(
    "trending_songs",
    "window_start bigint, rank int, artist string, song string, listeners bigint",
    primary_key=("window_start", "rank"),
)


def start_hourly_plays(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count distinct plays and listeners per hour and level, regardless of event arrival order.

    Distinct counts are not additive across micro-batches, so each hour's plays and listeners are kept in a state
    table, and each batch is deduplicated against the matching day partitions. A watermark would bound that state,
    but would silently drop rows from loads that arrive out of order.
    """

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        state_table = warehouse.table(HOURLY_PLAY_EVENTS)
        return batch_df.distinct().subtract(
            state_table.read(get_partition_values(state_table, batch_df))
        )

    def update_counts(
        table: Table, batch_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        increments = deduplicate_batch(batch_df).select(
            "hour_start",
            "level",
            F.isnotnull("ts").cast("bigint").alias("plays"),
            (F.isnull("ts") & F.isnotnull("user_id")).cast("bigint").alias("listeners"),
        )
        grouped = increments.unionByName(table.read()).groupBy("hour_start", "level")
        table.replace(
            grouped.agg(
                F.sum("plays").alias("plays"), F.sum("listeners").alias("listeners")
            ),
            idempotency_key,
        )

    def append_dedup_keys(
        table: Table, batch_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        table.append(deduplicate_batch(batch_df), idempotency_key)

    # Explode each event into two rows: one for the play and one, with null session_id and ts, for the listener.
    dedup_keys = events.filter(is_play() & ~_is_too_late()).select(
        floor_to("ts", HOUR).alias("hour_start"),
        "level",
        "user_id",
        F.inline(F.array(F.struct("session_id", "ts"), F.lit(None))).alias(
            "play_session", "play_ts"
        ),
        epoch_day("ts").alias("day"),
    )
    sinks = [(HOURLY_PLAYS, update_counts), (HOURLY_PLAY_EVENTS, append_dedup_keys)]
    return start_stream(
        dedup_keys.toDF(*HOURLY_PLAY_EVENTS.names), warehouse, sinks, interval
    )


def start_too_late_plays(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Store the late plays that `start_hourly_plays` excludes: those staged over `GRACE_DAYS` after the event date."""
    return start_stream(
        events.filter(is_play() & _is_too_late()),
        warehouse,
        [(TOO_LATE_PLAYS, append)],
        interval,
    )


def start_trending_songs(
    events: DataFrame, warehouse: Warehouse, size: int = 5, interval: str | None = None
) -> StreamingQuery:
    """Rank the top `size` songs by distinct listeners in 24-hour windows that slide every six hours.

    Late plays are always accepted, so windows never close and streaming state would grow without bound. Listens are
    stored in a table instead, and each micro-batch recomputes only the windows that overlap its days.
    """

    def update_rankings(
        table: Table, batch_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        day_ranges = DayRanges.of("slot", batch_df)
        window_start = F.col("window_start")
        epoch_days = day_ranges.numbers()
        is_affected = epoch_day(window_start).isin(epoch_days) | epoch_day(
            window_start + DAY - 1
        ).isin(epoch_days)
        candidate_listens = warehouse.table(LISTENS).read(
            day_ranges.numbers(margin_days=1)
        )
        counts = _count_listeners_per_window(candidate_listens).filter(is_affected)
        top_songs = top_n_per_group(
            counts, ["window_start"], [F.desc("listeners"), "artist", "song"], size
        )
        table.replace(
            top_songs.unionByName(table.read().filter(~is_affected)), idempotency_key
        )

    def append_listens(
        table: Table, batch_df: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        table.append(
            batch_df.distinct().withColumn("day", epoch_day("slot")), idempotency_key
        )

    plays = events.filter(is_play() & all_not_null("ts", "user_id", "artist", "song"))
    listens = plays.select(
        floor_to("ts", _WINDOW_SLIDE).alias("slot"), "user_id", "artist", "song"
    )
    return start_stream(
        listens,
        warehouse,
        [(LISTENS, append_listens), (TRENDING_SONGS, update_rankings)],
        interval,
    )


def _count_listeners_per_window(listens: DataFrame) -> DataFrame:
    """Count distinct listeners per song and sliding window, using only each user's first listen in the window."""
    slot = F.col("slot")
    user_song_window = Window.partitionBy("user_id", "artist", "song").orderBy(slot)
    return (
        listens.withColumn("last_heard", F.lag(slot).over(user_song_window))
        .withColumn(
            "window_start",
            F.explode(
                F.sequence(slot - DAY + _WINDOW_SLIDE, slot, F.lit(_WINDOW_SLIDE))
            ),
        )
        .filter("last_heard IS NULL OR last_heard < window_start")
        .groupBy("window_start", "artist", "song")
        .agg(F.count("*").alias("listeners"))
    )


def _is_too_late() -> Column:
    return F.datediff("load_date", utc_day("ts")) > GRACE_DAYS
