"""Song and artist popularity reports, built on the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import floor_to, utc_week
from playmart.functions.nulls import all_not_null
from playmart.operators.joins import skew_join
from playmart.operators.ranking import min_per_key, top_n_per_group
from playmart.storage.scratch import materialize


def top_songs(
    songplays: DataFrame, songs: DataFrame, artists: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` most played songs. These are broadcast, and listeners are counted only for them."""
    order_by = [F.desc("plays"), "song_id"]
    ranked_songs = (
        songplays.filter(F.isnotnull("song_id"))
        .groupBy("song_id")
        .agg(F.count("*").alias("plays"))
        .orderBy(*order_by)
        .limit(top_n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )
    return (
        songplays.join(F.broadcast(ranked_songs), "song_id")
        .groupBy("rank", "song_id", "plays")
        .agg(
            F.count_distinct("user_id").alias("listeners"),
            F.min("artist_id").alias("artist_id"),
        )
        .join(min_per_key(songs, "song_id", "title"), "song_id", "left")
        .join(
            min_per_key(artists, "artist_id", artist_name="name"), "artist_id", "left"
        )
        .select(
            "rank", "song_id", "title", "artist_id", "artist_name", "plays", "listeners"
        )
    )


def weekly_artist_chart(songplays: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's top artists by listeners, with their previous week's rank even if outside the top N.

    The previous rank is the number of artists ranked at least as high, which avoids sorting an entire week.
    """
    weekly_counts = materialize(
        songplays.filter(all_not_null("start_time", "artist_id"))
        .groupBy(utc_week("start_time").alias("week_start"), "artist_id")
        .agg(
            F.count_distinct("user_id").alias("listeners"), F.count("*").alias("plays")
        )
    )
    order_by = [F.desc("listeners"), F.desc("plays"), "artist_id"]
    chart = materialize(top_n_per_group(weekly_counts, ["week_start"], order_by, top_n))

    join_keys = ["week_start", "artist_id"]
    sort_key = F.struct(
        (-F.col("listeners")).alias("by_listeners"),
        (-F.col("plays")).alias("by_plays"),
        "artist_id",
    )
    previous_week = weekly_counts.select(
        F.date_add("week_start", 7).alias("week_start"),
        "artist_id",
        sort_key.alias("own"),
    )
    returning_artists = previous_week.join(chart, join_keys, "left_semi")
    previous_ranks = (
        skew_join(
            previous_week.select("week_start", F.col("own").alias("rival")),
            returning_artists,
            ["week_start"],
        )
        .groupBy(*join_keys)
        .agg(
            F.count_if(F.col("rival") <= F.col("own"))
            .cast("int")
            .alias("previous_rank")
        )
    )
    return chart.join(previous_ranks, join_keys, "left").select(
        "week_start", "rank", "artist_id", "listeners", "plays", "previous_rank"
    )


def catalog_reach(songs: DataFrame, songplays: DataFrame) -> DataFrame:
    """Compute each artist's catalog size, unplayed song count, total plays and top song's share of plays."""
    artist_songs = (
        songs.filter(F.isnotnull("artist_id")).select("artist_id", "song_id").distinct()
    )
    return (
        skew_join(
            artist_songs,
            songplays.groupBy("song_id").count(),
            ["song_id"],
            "left",
            profile=songs,
        )
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("songs"),
            F.count_if(F.isnull("count")).alias("unplayed_songs"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("plays"),
            (F.max("count") / F.sum("count")).alias("top_song_share"),
        )
    )


def aggregate_by_artist_area(
    songplays: DataFrame, artists: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Aggregate plays by the artist's lat/lon grid cell. Plays without valid coordinates form one null group."""
    coordinates = F.min(F.struct("latitude", "longitude"))
    artist_cells = (
        artists.filter(
            F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
        )
        .groupBy("artist_id")
        .agg(
            floor_to(F.floor(coordinates["latitude"]), cell_degrees)
            .cast("int")
            .alias("cell_lat"),
            floor_to(F.floor(coordinates["longitude"]), cell_degrees)
            .cast("int")
            .alias("cell_lon"),
        )
    )
    return (
        skew_join(songplays, artist_cells, ["artist_id"], "left")
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("artist_id").alias("artists"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )
