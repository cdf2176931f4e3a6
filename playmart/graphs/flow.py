"""The graph of transitions between consecutive songs within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import symmetrize_pairs
from playmart.operators.graph import hop_counts, page_rank
from playmart.reports.sessions import build_play_sequence
from playmart.storage.scratch import ScratchTable, materialize


def count_song_transitions(songplays: DataFrame) -> DataFrame:
    """Count direct transitions from song `src` to `dst` as `weight`. A null `dst` marks the end of a session."""
    play_sequence = build_play_sequence(songplays, "dst")
    return play_sequence.groupBy(F.col("song_id").alias("src"), "dst").agg(
        F.count("*").alias("weight")
    )


def build_skip_gram_pairs(songplays: DataFrame, window_size: int = 4) -> DataFrame:
    """Return (user_id, src, dst) rows, in both directions, for different songs at most `window_size` plays apart.

    `window_size` is the skip-gram context window, which makes the result depend on play order within a session.
    """
    lead_cols = [f"ahead_{offset}" for offset in range(1, window_size + 1)]
    play_sequence = build_play_sequence(songplays, *lead_cols)
    pairs = play_sequence.select(
        "user_id",
        F.col("song_id").alias("src"),
        F.explode(F.array(*lead_cols)).alias("dst"),
    )
    return symmetrize_pairs(pairs.filter("src <> dst"), "src", "dst")


def compute_song_page_rank(songplays: DataFrame) -> DataFrame:
    """Compute PageRank over the weighted song transition graph, excluding self-loops."""
    with ScratchTable(count_song_transitions(songplays)) as transitions:
        songs = transitions.rows.select(F.col("src").alias("id")).distinct()
        return page_rank(
            songs, transitions.rows.filter("src <> dst")
        ).withColumnRenamed("id", "song_id")


def count_hops_from_top_song(songplays: DataFrame) -> DataFrame:
    """Return the shortest-path hop count from the most played song to each song, or null if unreachable."""
    transitions = materialize(count_song_transitions(songplays))
    songs = transitions.groupBy(F.col("src").alias("id")).agg(
        F.sum("weight").alias("plays")
    )
    hops = hop_counts(
        songs.orderBy(F.desc("plays"), "id").limit(1), transitions.filter("src <> dst")
    )
    return songs.join(hops, "id", "left").select(F.col("id").alias("song_id"), "hops")
