"""Audience reports by user, time and location, built on the star schema.

Dimensions may have duplicate or missing keys. They are deduplicated by key and left-joined, so every fact row
is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import floor_to, utc_day, utc_month
from playmart.functions.pages import is_paid
from playmart.operators.joins import skew_join
from playmart.operators.ranking import min_per_key, most_frequent
from playmart.schemas import define_table

PLAYS_CUBE = define_table(
    "plays_cube",
    "rolled_up int, play_month date, level string, decade int, plays bigint, listeners bigint",
    primary_key=("rolled_up", "play_month", "level", "decade"),
)


def aggregate_by_weekday_hour(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Count plays and listeners by weekday and hour. Plays with no time dimension match form one null group."""
    time_lookup = min_per_key(time, "start_time", "weekday", "hour")
    return (
        skew_join(songplays, time_lookup, ["start_time"], "left")
        .groupBy("weekday", "hour")
        .agg(
            F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
        )
    )


def aggregate_by_level_gender(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate plays by gender and by level at play time, since the user dimension's level may be stale."""
    user_counts = songplays.groupBy("user_id", "level").agg(
        F.count("*").alias("plays"), F.count_distinct("session_id").alias("sessions")
    )
    return (
        user_counts.join(min_per_key(users, "user_id", "gender"), "user_id", "left")
        .groupBy("level", "gender")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("listeners"),
            F.sum("sessions").alias("sessions"),
        )
        .withColumn("play_share", F.col("plays") / songplays.agg(F.count("*")).scalar())
    )


def aggregate_by_location(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Compute each location's totals and top artist, counting by listener and by artist in a single scan."""
    play_counts = songplays.groupingSets(
        [("location", "user_id"), ("location", "artist_id")],
        "location",
        "user_id",
        "artist_id",
    ).agg(F.count("*").alias("count"), F.count_if(is_paid()).alias("paid"))
    is_user_group = F.isnotnull("user_id")
    location_totals = play_counts.groupBy("location").agg(
        F.sum(F.when(is_user_group, F.col("count"))).alias("plays"),
        F.count("user_id").alias("listeners"),
        F.sum(F.when(is_user_group, F.col("paid"))).alias("paid"),
        most_frequent("artist_id", "count").alias("artist_id"),
    )
    artist_names = min_per_key(artists, "artist_id", top_artist_name="name")
    return skew_join(
        location_totals, artist_names, ["artist_id"], "left", profile=songplays
    ).select(
        "location",
        "plays",
        "listeners",
        (F.col("paid") / F.col("plays")).alias("paid_share"),
        F.col("artist_id").alias("top_artist_id"),
        "top_artist_name",
    )


def summarize_users(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Summarize listening activity per user. `song_seconds` assumes every song is played in full."""
    activity = (
        songplays.groupBy("user_id", "session_id", utc_day("start_time").alias("day"))
        .agg(
            F.count("*").alias("plays"),
            F.min("start_time").alias("first"),
            F.max("start_time").alias("last"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("day").alias("active_days"),
            F.min("first").alias("first_play"),
            F.max("last").alias("last_play"),
        )
    )
    user_song_counts = songplays.groupBy("user_id", "song_id").count()
    song_stats = (
        skew_join(
            user_song_counts,
            min_per_key(songs, "song_id", "duration"),
            ["song_id"],
            "left",
            profile=songplays,
        )
        .groupBy("user_id")
        .agg(
            F.count("song_id").alias("songs"),
            F.sum(F.col("count") * F.coalesce("duration", F.lit(0.0))).alias(
                "song_seconds"
            ),
            most_frequent("song_id", "count").alias("favorite_song_id"),
        )
    )
    return activity.join(song_stats, "user_id").select(
        "user_id",
        "plays",
        "sessions",
        "songs",
        "active_days",
        "first_play",
        "last_play",
        "song_seconds",
        "favorite_song_id",
    )


def plays_cube(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Build a cube of plays and listeners by month, level and release decade.

    `rolled_up` is a bitmask of the dimensions aggregated away: 4 for month, 2 for level and 1 for decade.
    """
    decades = (
        songs.filter(F.col("year") > 0)
        .groupBy("song_id")
        .agg(floor_to(F.max("year"), 10).alias("decade"))
    )
    return (
        skew_join(songplays, decades, ["song_id"], "left")
        .groupBy(
            utc_month("start_time").alias("play_month"), "level", "decade", "user_id"
        )
        .count()
        .cube("play_month", "level", "decade")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
        .select(*PLAYS_CUBE.names)
    )
