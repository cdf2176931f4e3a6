"""Per-user streaming tables whose results are the same even when events arrive late or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions import pages
from playmart.functions.clock import DAY, HOUR, MINUTE, epoch_day, floor_div
from playmart.functions.nulls import all_not_null
from playmart.functions.pages import is_play
from playmart.operators.frames import union_all
from playmart.operators.periods import DayRanges
from playmart.schemas import define_table
from playmart.storage.tables import IdempotencyKey, Table
from playmart.storage.warehouse import Warehouse
from playmart.streaming.runner import append, get_partition_values, start_stream, upsert

INACTIVITY_GAP = 30 * MINUTE

_USER_BUCKETS = 32

USER_STATE = define_table(
    "user_state",
    "user_id bigint, level string, first_ts bigint, last_ts bigint, last_play_ts bigint, bucket int",
    primary_key=("user_id",),
    partition_by="bucket",
)
USER_VISITS = define_table(
    "user_visits",
    "user_id bigint, start_ts bigint, end_ts bigint, row_count bigint, plays bigint, day bigint",
    primary_key=("user_id", "start_ts"),
    partition_by="day",
)
PLAYS_AND_UPGRADES = define_table(
    "plays_and_upgrades",
    "user_id bigint, ts bigint, page string, day bigint",
    partition_by="day",
)
PLAYS_AFTER_UPGRADE = define_table(
    "plays_after_upgrade",
    "user_id bigint, upgrade_ts bigint, plays bigint, first_play_ts bigint, day bigint",
    primary_key=("user_id", "upgrade_ts"),
    partition_by="day",
)


def start_user_state(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Track each user's latest level and first and last activity. The state is one small row per user."""
    state = (
        events.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id")
        .agg(
            F.max(F.when(F.isnotnull("level"), F.struct("ts", "level")))["level"].alias(
                "level"
            ),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max(F.when(is_play(), F.col("ts"))).alias("last_play_ts"),
        )
        .withColumn("bucket", F.pmod(F.hash("user_id"), _USER_BUCKETS))
    )
    return start_stream(state, warehouse, [(USER_STATE, upsert)], interval)


def start_user_visits(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Sessionize events into visits that end after 30 minutes of inactivity.

    Spark's session windows emit a visit only after the watermark finalizes it. Here, open visits are visible
    immediately and a late event can still merge two existing ones. Visits are partitioned by start day, with rare
    visits of a day or longer in the null partition, so a batch reads only that partition and its own and adjacent days.
    """

    def merge_visits(
        table: Table, batch: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        days = DayRanges.of("ts", batch)
        candidates = table.read({None, *days.numbers(margin_days=1)})
        is_affected = days.overlap(F.col("start_ts"), F.col("end_ts"), INACTIVITY_GAP)
        affected_partitions = get_partition_values(
            table, candidates.filter(is_affected)
        )
        existing = table.read(affected_partitions)
        merged = _merge_intervals(
            union_all([_build_activity_intervals(batch), existing.filter(is_affected)])
        )
        table.replace(
            merged.unionByName(existing.filter(~is_affected)),
            idempotency_key,
            partitions=affected_partitions,
        )

    valid_events = events.filter(all_not_null("user_id", "ts")).select(
        "user_id", "ts", "page"
    )
    return start_stream(
        valid_events, warehouse, [(USER_VISITS, merge_visits)], interval
    )


def start_plays_after_upgrade(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count each user's plays in the hour after each of their upgrades.

    Plays and upgrades are appended to an event log, and counts are recomputed for the days each batch affects.
    """

    def recompute_counts(
        table: Table, batch: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        days = DayRanges.of(
            "ts", batch.select(F.explode(F.array("ts", F.col("ts") - HOUR)).alias("ts"))
        )
        log = warehouse.table(PLAYS_AND_UPGRADES).read(days.numbers(margin_days=1))
        counts = _count_plays_in_next_hour(
            log.filter(~is_play() & F.col("day").isin(days.numbers())),
            log.filter(is_play()),
        )
        table.replace(
            counts.withColumn("day", epoch_day("upgrade_ts")),
            idempotency_key,
            partitions=days.numbers(),
        )

    relevant_events = events.filter(
        all_not_null("user_id", "ts")
        & F.col("page").isin(pages.PLAY, pages.UPGRADE_DONE)
    )
    sinks = [(PLAYS_AND_UPGRADES, append), (PLAYS_AFTER_UPGRADE, recompute_counts)]
    log_entries = relevant_events.select(
        "user_id", "ts", "page", epoch_day("ts").alias("day")
    )
    return start_stream(log_entries, warehouse, sinks, interval)


def _build_activity_intervals(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one interval per user and half hour.

    An interval is too short to contain an inactivity gap, and even a very active user has at most 48 per day.
    """
    return events.groupBy("user_id", floor_div("ts", INACTIVITY_GAP).alias("slot")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("row_count"),
        F.count_if(is_play()).alias("plays"),
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals into visits when they overlap or are separated by at most the inactivity gap."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    gap = F.col("start_ts") - F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("is_new", gap > INACTIVITY_GAP)
        .withColumn("visit", F.count_if("is_new").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("row_count").alias("row_count"),
            F.sum("plays").alias("plays"),
        )
        .withColumn(
            "day",
            F.when(
                F.col("end_ts") - F.col("start_ts") < DAY - INACTIVITY_GAP,
                epoch_day("start_ts"),
            ),
        )
        .drop("visit")
    )


def _count_plays_in_next_hour(upgrades: DataFrame, plays: DataFrame) -> DataFrame:
    """Count plays after each upgrade using running totals, since a range join is quadratic for shared accounts.

    The hour after an upgrade covers the rest of one hourly bucket and the start of the next. A marker row at each
    boundary gets a partial aggregate from a window over its bucket, and the two are then combined.
    """
    markers = (
        upgrades.select("user_id", F.col("ts").alias("upgrade_ts"))
        .distinct()
        .withColumn("ts", F.explode(F.array("upgrade_ts", F.col("upgrade_ts") + HOUR)))
        .withColumn("hour", floor_div("ts", HOUR))
    )
    play_timestamps = (
        plays.select("user_id", floor_div("ts", HOUR).alias("hour"), "ts")
        .distinct()
        .join(markers, ["user_id", "hour"], "left_semi")
        .withColumn("play_ts", F.col("ts"))
    )
    hour_window = Window.partitionBy("user_id", "hour")
    running_window = hour_window.orderBy("ts")
    following_window = hour_window.orderBy(F.desc("ts")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    partial_aggregates = {
        name: F.when(
            F.col("ts") == F.col("upgrade_ts"), agg.over(following_window)
        ).otherwise(agg.over(running_window))
        for name, agg in {
            "plays": F.count("play_ts"),
            "first_play_ts": F.min("play_ts"),
        }.items()
    }
    return (
        union_all([markers, play_timestamps])
        .withColumns(partial_aggregates)
        .filter(F.isnotnull("upgrade_ts"))
        .groupBy("user_id", "upgrade_ts")
        .agg(
            F.sum("plays").alias("plays"), F.min("first_play_ts").alias("first_play_ts")
        )
    )
