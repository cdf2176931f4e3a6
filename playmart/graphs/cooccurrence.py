"""Exact nearest neighbors of each song, by Jaccard similarity of the sessions in which the songs were played.

Co-occurrences are counted by generating song pairs within each session, in tiles. A long session, such as an in-store
player covering half the catalog, would produce billions of pairs. Songs with the same set of long sessions are therefore
collapsed into one equivalence class (`crowd`). This never adds pairs, and an isolated long session produces none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import symmetrize_pairs
from playmart.operators.joins import skew_join
from playmart.operators.pairs import generate_bucket_pairs
from playmart.operators.ranking import top_n_per_group
from playmart.operators.skew import with_group_aggregate
from playmart.reports.sessions import SESSION_KEY
from playmart.storage.scratch import materialize


def find_similar_songs(
    songplays: DataFrame, top_n: int = 10, giant_songs: int = 256
) -> DataFrame:
    """Return the `top_n` most similar songs for each song, among those sharing at least two sessions with it.

    Sessions with more than `giant_songs` distinct songs are treated as long. This only affects performance.
    """
    plays = songplays.filter(F.isnotnull("song_id"))
    distinct_plays = plays.select(*SESSION_KEY, "song_id").distinct()
    memberships = materialize(
        with_group_aggregate(
            distinct_plays, SESSION_KEY, "members", F.count("*"), profile=plays
        )
    )
    is_long = F.col("members") > giant_songs
    class_id = F.bit_xor(F.when(is_long, F.xxhash64(*SESSION_KEY)).otherwise(0))
    songs = memberships.groupBy("song_id").agg(
        F.count("*").alias("sessions"), class_id.alias("crowd")
    )
    songs = materialize(
        songs.filter("sessions >= 2").withColumn(
            "song", F.struct("song_id", "sessions", "crowd")
        )
    )
    memberships = skew_join(memberships, songs, ["song_id"])

    long_counts = materialize(_count_shared_long_sessions(memberships.filter(is_long)))
    short_counts = (
        generate_bucket_pairs(
            memberships.filter(~is_long), SESSION_KEY, "song", "members"
        )
        .groupBy("a", "b")
        .count()
    )
    class_keys = {
        "x": F.least("a.crowd", "b.crowd"),
        "y": F.greatest("a.crowd", "b.crowd"),
    }
    joined_counts = skew_join(
        materialize(short_counts.withColumns(class_keys)),
        long_counts,
        ["x", "y"],
        "left",
    )
    total_counts = joined_counts.selectExpr(
        "a", "b", "count + coalesce(shared, 0) AS shared"
    ).filter("shared >= 2")

    pairs = symmetrize_pairs(total_counts, "a", "b").unionByName(
        _long_session_candidates(songs, long_counts, top_n)
    )
    scored = (
        pairs.groupBy("a", "b")
        .agg(F.max("shared").alias("shared"))
        .selectExpr(
            "a.song_id",
            "b.song_id AS other_song_id",
            "shared AS shared_sessions",
            "shared / (a.sessions + b.sessions - shared) AS similarity",
        )
    )
    order_by = [F.desc("similarity"), F.desc("shared_sessions"), "other_song_id"]
    return top_n_per_group(scored, ["song_id"], order_by, top_n).select(
        "song_id", "rank", *scored.columns[1:]
    )


def _count_shared_long_sessions(memberships: DataFrame) -> DataFrame:
    """Count the long sessions `shared` by each pair of equivalence classes x <= y."""
    session_classes = materialize(memberships.select(*SESSION_KEY, "crowd").distinct())
    with_sizes = with_group_aggregate(
        session_classes, SESSION_KEY, "members", F.count("*")
    )
    pairs = generate_bucket_pairs(with_sizes, SESSION_KEY, "crowd", "members").union(
        session_classes.select("crowd", "crowd")
    )
    return pairs.groupBy("a", "b").count().toDF("x", "y", "shared")


def _long_session_candidates(
    songs: DataFrame, long_counts: DataFrame, top_n: int
) -> DataFrame:
    """Return the top candidate neighbors `b` of each song `a`, counting only long sessions as `shared`.

    Any other song that shares no short session with `a` ranks below all of these, because short sessions can only
    raise their scores. Candidates are computed once per equivalence class and session count, since such songs have
    the same candidates. Within a class, only the songs with the fewest sessions can rank in any song's top N.
    """
    group_keys = ["crowd", "sessions"]
    limit_with_self = top_n + 1
    top_per_class = top_n_per_group(
        songs, ["crowd"], ["sessions", "song_id"], limit_with_self
    )
    edges = long_counts.filter("shared >= 2")
    edges = edges.union(edges.filter("x <> y").select("y", "x", "shared")).toDF(
        "crowd", "other", "shared"
    )
    class_candidates = skew_join(
        edges, top_per_class.selectExpr("crowd AS other", "song AS b"), ["other"]
    )
    candidates = skew_join(
        class_candidates, songs.select(*group_keys).distinct(), ["crowd"], profile=edges
    )
    order_by = [
        F.expr("shared / (sessions + b.sessions - shared)").desc(),
        F.desc("shared"),
        "b.song_id",
    ]
    neighbors = top_n_per_group(
        candidates, group_keys, order_by, limit_with_self
    ).select(*group_keys, "b", "shared")
    return (
        skew_join(songs, neighbors, group_keys)
        .filter("song_id <> b.song_id")
        .selectExpr("song AS a", "b", "shared")
    )
