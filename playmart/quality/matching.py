"""Audits of the join between plays and the catalog: unmatched plays, fan-out and pending inserts.

Plays are aggregated by song key before joining to the catalog, so popular songs do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import utc_day
from playmart.functions.nulls import all_not_null
from playmart.functions.text import normalize_text
from playmart.operators.frames import union_all
from playmart.operators.fuzzy import edit_distance_join
from playmart.operators.guards import anti_join_existing
from playmart.operators.joins import skew_join
from playmart.plans.star import PLAY_KEY, SONG_KEY, select_with_song_key, plays
from playmart.storage.scratch import materialize


def find_unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the song keys with no catalog match. `reason` is `null_key` or the key part that failed to match."""
    songs_df = select_with_song_key(catalog)
    unmatched_df = _find_unmatched_keys(events, catalog)
    for flag, join_keys in [
        ("known_title", ["song", "artist"]),
        ("known_artist", ["artist"]),
    ]:
        lookup_df = songs_df.select(*join_keys).distinct().withColumn(flag, F.lit(True))
        unmatched_df = skew_join(
            unmatched_df, lookup_df, join_keys, "left", profile=plays(events)
        )
    reason = (
        F.when(~all_not_null(*SONG_KEY), "null_key")
        .when(F.col("known_title"), "length")
        .when(F.col("known_artist"), "title")
        .otherwise("artist")
    )
    return unmatched_df.select(*SONG_KEY, reason.alias("reason"), "plays")


def fuzzy_match_songs(
    events: DataFrame,
    catalog: DataFrame,
    max_edits: int = 2,
    max_length_gap: float = 1.0,
) -> DataFrame:
    """Return the best fuzzy catalog match, if any, for each song key that fails the exact join.

    Case and surrounding spaces are ignored. Titles may differ by up to `max_edits` edits and lengths by up to
    `max_length_gap` seconds. Candidates are blocked on artist, length bucket and a key derived from the title.
    The lowest edit distance takes priority, so the search starts at 0 and allows one more edit on each pass,
    retrying only the keys that are still unmatched.
    """

    def to_bucket(seconds: Column) -> Column:
        return F.floor(seconds / (8 * max_length_gap + 1))

    # The margin allows for rounding errors at bucket boundaries.
    length = F.col("length")
    margin = 1.5 * max_length_gap
    unmatched_df = materialize(
        _find_unmatched_keys(events, catalog)
        .filter(all_not_null(*SONG_KEY))
        .withColumn(
            "band",
            F.explode(
                F.sequence(to_bucket(length - margin), to_bucket(length + margin))
            ),
        )
        .select(
            *SONG_KEY,
            "plays",
            normalize_text("song").alias("heard"),
            F.xxhash64(normalize_text("artist"), "band").alias("block"),
        )
    )
    candidates_df = (
        catalog.filter(all_not_null("song_id", "title", "artist_name", "duration"))
        .groupBy(
            normalize_text("title").alias("listed"),
            normalize_text("artist_name").alias("name"),
            "duration",
        )
        .agg(F.min("song_id").alias("song_id"))
        .withColumn("block", F.xxhash64("name", to_bucket(F.col("duration"))))
    )
    candidates_df = materialize(
        skew_join(candidates_df, unmatched_df, ["block"], "left_semi")
    )
    match_dfs = []
    for edit_distance in range(max_edits + 1):
        best_matches_df = (
            edit_distance_join(
                unmatched_df, "heard", candidates_df, "listed", "block", edit_distance
            )
            .withColumn("length_gap", F.abs(length - F.col("duration")))
            .filter(
                (F.col("length_gap") <= max_length_gap)
                & (F.col("name") == normalize_text("artist"))
            )
            .groupBy(*SONG_KEY, "plays")
            .agg(F.min(F.struct("edits", "length_gap", "song_id")).alias("pick"))
        )
        match_dfs.append(materialize(best_matches_df))
        unmatched_df = unmatched_df.join(match_dfs[-1], SONG_KEY, "left_anti")
    return union_all(match_dfs).select(
        *SONG_KEY, "pick.song_id", "pick.edits", "pick.length_gap", "plays"
    )


def find_ambiguous_keys(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the song keys duplicated in the catalog. Their plays fan out to one fact row per catalog row."""
    duplicates_df = (
        select_with_song_key(catalog, "song_id")
        .filter(all_not_null(*SONG_KEY))
        .groupBy(*SONG_KEY)
        .agg(
            F.count("*").alias("song_rows"),
            F.count_distinct("song_id").alias("song_ids"),
        )
        .filter(F.col("song_rows") > 1)
    )
    return (
        duplicates_df.join(_count_plays_by_song_key(events), SONG_KEY, "left")
        .fillna({"plays": 0})
        .withColumn("extra_rows", F.col("plays") * (F.col("song_rows") - 1))
        .withColumnsRenamed(
            {"song": "title", "artist": "artist_name", "length": "duration"}
        )
    )


def reconcile_plays_by_day(
    events: DataFrame, catalog: DataFrame, songplays_df: DataFrame
) -> DataFrame:
    """Count each day's staged plays as unmatched, stored or pending. `pending_rows` counts the fact rows to insert."""
    staged_df = plays(events)
    new_df = anti_join_existing(staged_df, songplays_df, PLAY_KEY, "start_time")
    play_counts_df = (
        staged_df.withColumn("is_unstored", F.lit(False))
        .unionByName(new_df.withColumn("is_unstored", F.lit(True)))
        .groupBy(utc_day("start_time").alias("play_date"), *SONG_KEY)
        .agg(
            F.count_if(~F.col("is_unstored")).alias("staged"),
            F.count_if("is_unstored").alias("unstored"),
        )
    )
    song_counts_df = (
        select_with_song_key(catalog)
        .groupBy(*SONG_KEY)
        .agg(F.count("*").alias("song_rows"))
    )
    is_matched = F.isnotnull("song_rows")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return (
        play_counts_df.join(song_counts_df, SONG_KEY, "left")
        .groupBy("play_date")
        .agg(
            F.sum("staged").alias("staged"),
            sum_if(~is_matched, F.col("staged")).alias("unmatched"),
            sum_if(is_matched, F.col("staged") - F.col("unstored")).alias("stored"),
            sum_if(is_matched, F.col("unstored")).alias("pending"),
            sum_if(is_matched, F.col("unstored") * F.col("song_rows")).alias(
                "pending_rows"
            ),
        )
    )


def _count_plays_by_song_key(events: DataFrame) -> DataFrame:
    return plays(events).groupBy(*SONG_KEY).agg(F.count("*").alias("plays"))


def _find_unmatched_keys(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return _count_plays_by_song_key(events).join(
        select_with_song_key(catalog).distinct(), SONG_KEY, "left_anti"
    )
