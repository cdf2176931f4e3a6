"""Community detection: find groups of songs that co-occur more with each other than with other songs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.communities import detect_item_communities
from playmart.operators.joins import skew_join
from playmart.operators.ranking import most_frequent
from playmart.reports.sessions import SESSION_KEY
from playmart.storage.scratch import materialize


def detect_song_communities(songplays: DataFrame) -> DataFrame:
    """Return one row per played song with its community id, community size and play count.

    `community_id` is the community's most played song. A song with no co-occurrences forms a singleton community.
    """
    plays = songplays.filter(F.isnotnull("song_id"))
    memberships = plays.select(
        F.col("song_id").alias("item"), F.xxhash64(*SESSION_KEY).alias("group")
    ).distinct()
    songs = materialize(
        with_communities(
            plays.groupBy("song_id").agg(F.count("*").alias("plays")), memberships
        )
    )
    community_stats = songs.groupBy("scene").agg(
        most_frequent("song_id", "plays").alias("community_id"),
        F.count("*").alias("community_size"),
    )
    return skew_join(songs, community_stats, ["scene"]).select(
        "song_id", "community_id", "community_size", "plays"
    )


def with_communities(songs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add each song's community label as `scene`, based on the (item, group) rows in `memberships`."""
    labeled = songs.join(
        detect_item_communities(memberships).withColumnRenamed("item", "song_id"),
        "song_id",
        "left",
    )
    return labeled.withColumn(
        "scene", F.coalesce("community", F.xxhash64("song_id"))
    ).drop("community")
