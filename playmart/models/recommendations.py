"""Recommendations from a mixture of song communities (scenes): user-scene affinity times song popularity.

Scenes, affinities and listener counts are derived from all (user, song) play counts. Songs within a scene rank
the same for every user, so scoring only the top few songs of each ranking gives a user's exact top N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.nulls import all_not_null
from playmart.graphs.scenes import with_communities
from playmart.operators.ids import with_dense_ids
from playmart.operators.joins import skew_join
from playmart.operators.ranking import top_n_per_group
from playmart.storage.scratch import ScratchTable, materialize

# Pseudo-count of plays per user, distributed by global popularity, to smooth the scores of users with little history.
_PRIOR_PLAYS = 3

_RANKS_PER_ROW = 1000


def recommend(songplays: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank up to `top_n` songs per user from those that have plays but that the user has not played."""
    play_counts = (
        songplays.filter(all_not_null("song_id", "start_time"))
        .groupBy("user_id", "song_id")
        .count()
    )
    counts_table = ScratchTable(play_counts, size=F.count("*"))
    interactions = counts_table.rows
    prior = _PRIOR_PLAYS / max(counts_table.metrics["size"], 1)
    listener_counts = interactions.groupBy("song_id").agg(
        F.count("*").alias("listeners")
    )
    songs = materialize(
        with_communities(
            listener_counts,
            interactions.selectExpr("song_id AS item", "user_id AS group"),
        )
    )

    popularity_order = [F.desc("listeners"), "song_id"]
    global_ranking, scene_ranking = (
        with_dense_ids(songs, "place", [*prefix, *popularity_order])
        for prefix in ([], ["scene"])
    )
    scene_stats = scene_ranking.groupBy("scene").agg(
        F.min("place").alias("top"), F.max("place").alias("end"), F.sum("listeners")
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    play_weight = F.sum(F.sqrt("count").cast("decimal(20, 8)")).alias("liking")
    user_scenes = (
        skew_join(interactions, songs, ["song_id"])
        .groupBy("user_id", "scene")
        .agg(F.count("*").alias("known"), play_weight)
    )
    scene_ranges = skew_join(
        materialize(user_scenes), scene_stats, ["scene"]
    ).selectExpr(
        "user_id",
        "double(liking) / `sum(listeners)` AS taste",
        "top",
        f"least(top + known + {top_n - 1}, end) AS last",
    )
    global_ranges = interactions.groupBy("user_id").agg(
        (F.count("*") + top_n - 1).alias("last")
    )

    scores = (
        _get_top_songs(scene_ranges, scene_ranking)
        .unionByName(
            _get_top_songs(
                global_ranges.selectExpr("*", "0D AS taste", "0L AS top"),
                global_ranking,
            )
        )
        .groupBy("user_id", "song_id")
        .agg(F.max((F.col("taste") + prior) * F.col("listeners")).alias("score"))
        .join(interactions, ["user_id", "song_id"], "left_anti")
    )
    ranked = top_n_per_group(scores, ["user_id"], [F.desc("score"), "song_id"], top_n)
    return ranked.select("user_id", "rank", "song_id", "score")


def _get_top_songs(rank_ranges: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return the songs ranked from `top` to `last`, inclusive, for each (user_id, taste)."""
    last, first = F.col("last"), F.col("first")
    ranks = (
        rank_ranges.withColumn(
            "first", F.explode(F.sequence("top", last, F.lit(_RANKS_PER_ROW)))
        )
        .repartition("user_id", "first")
        .withColumn(
            "place",
            F.explode(F.sequence(first, F.least(first + _RANKS_PER_ROW - 1, last))),
        )
    )
    return skew_join(ranks.select("user_id", "taste", "place"), ranking, ["place"])
