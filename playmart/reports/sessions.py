"""Session reports. Sessions are keyed by (user_id, session_id), since users can share a session id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import SECOND
from playmart.functions.nulls import all_not_null
from playmart.functions.pages import is_play
from playmart.operators.sequences import (
    distinct_with_next_timestamp,
    aggregate_with_neighbors,
)
from playmart.operators.skew import apply_with_single_shuffle
from playmart.schemas import STAGING_EVENTS

SESSION_KEY = ["user_id", "session_id"]
_EVENT_ORDER = ["ts", "item_in_session", "page"]


def session_summaries(events: DataFrame) -> DataFrame:
    """Summarize each session's time range, event counts, and entry and exit pages, after deduplicating events."""

    def summarize(df: DataFrame) -> DataFrame:
        sessions = df.distinct().groupBy(*SESSION_KEY)
        return sessions.agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("event_count"),
            F.count_if(is_play()).alias("plays"),
            F.min(F.struct(*_EVENT_ORDER))["page"].alias("entry_page"),
            F.max(F.struct(*_EVENT_ORDER))["page"].alias("exit_page"),
        )

    return apply_with_single_shuffle(
        events.filter(all_not_null(*SESSION_KEY, "ts")).select(*STAGING_EVENTS.names),
        SESSION_KEY,
        summarize,
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions. A null `to_page` marks the end of the session."""
    page_views = events.filter(all_not_null(*SESSION_KEY, "ts", "page"))
    return (
        aggregate_with_neighbors(
            page_views, SESSION_KEY, _EVENT_ORDER, to_page=("page", 1)
        )
        .groupBy(F.col("page").alias("from_page"), "to_page")
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "share",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")),
        )
    )


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute the skip rate per song, excluding the last play of each session.

    A play counts as skipped if the session's next play starts before the song's halfway point.
    """
    columns = [*SESSION_KEY, "ts", "artist", "song", "length"]
    plays = events.filter(is_play() & all_not_null(*columns)).select(*columns)
    is_skipped = F.col("next_ts") - F.col("ts") < F.col("length") * (SECOND / 2)
    return (
        distinct_with_next_timestamp(plays, SESSION_KEY, "ts", "next_ts")
        .filter(F.isnotnull("next_ts"))
        .groupBy("artist", "song")
        .agg(F.count("*").alias("judged"), F.count_if(is_skipped).alias("skipped"))
        .withColumn("skip_rate", F.col("skipped") / F.col("judged"))
    )


def build_play_sequence(songplays: DataFrame, *lead_columns: str) -> DataFrame:
    """Return one `song_id` per session and timestamp, with the session's next songs in `lead_columns`.

    A play that matched multiple catalog rows keeps the smallest song id.
    """
    valid_plays = songplays.filter(all_not_null("start_time", "song_id"))
    lead_specs = {
        name: ("song_id", offset) for offset, name in enumerate(lead_columns, start=1)
    }
    return aggregate_with_neighbors(
        valid_plays,
        SESSION_KEY,
        ["start_time"],
        F.min("song_id").alias("song_id"),
        **lead_specs,
    )


def find_frequent_sequences(songplays: DataFrame, min_listeners: int = 2) -> DataFrame:
    """Find sequences of three distinct songs played consecutively by at least `min_listeners` users."""
    sequence_columns = ["song_1", "song_2", "song_3"]
    return (
        build_play_sequence(songplays, "song_2", "song_3")
        .withColumnRenamed("song_id", "song_1")
        .filter("song_1 <> song_2 AND song_2 <> song_3 AND song_1 <> song_3")
        .groupBy(*sequence_columns, *SESSION_KEY)
        .count()
        .groupBy(*sequence_columns)
        .agg(
            F.count_distinct("user_id").alias("listeners"),
            F.count("*").alias("sessions"),
            F.sum("count").alias("occurrences"),
        )
        .filter(F.col("listeners") >= min_listeners)
    )
