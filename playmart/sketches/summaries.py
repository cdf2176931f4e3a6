"""Approximate counts and quantiles from mergeable sketches, and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.chance import deterministic_uniform
from playmart.functions.clock import utc_day
from playmart.functions.nulls import all_not_null
from playmart.functions.pages import is_play
from playmart.schemas import define_table

DAILY_AUDIENCE = define_table(
    "daily_audience",
    "day date, plays bigint, listeners binary, songs binary",
    primary_key=("day",),
)

# HyperLogLog with 2^14 registers takes about 8 kB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A frequent-items sketch of this capacity has a maximum error of 3.5 / 16384 (0.022%) of the total count.
_TRACKED_SONGS = 10_000
_SKETCH_GROUPS = 256


def daily_audience(songplays: DataFrame) -> DataFrame:
    """Compute each day's exact play count and HyperLogLog sketches of its distinct listeners and songs."""
    # Song ids are hashed first, since the sketch would ignore an empty string.
    song_hash = F.when(F.isnotnull("song_id"), F.xxhash64("song_id"))
    return (
        songplays.filter(F.isnotnull("start_time"))
        .groupBy(utc_day("start_time").alias("day"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("listeners"),
            F.hll_sketch_agg(song_hash, _HLL_LG_CONFIG_K).alias("songs"),
        )
    )


def estimate_audience_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners and songs per day, week and month by merging the daily sketches."""
    periods = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    return (
        daily_sketches.withColumns(periods)
        .unpivot(
            ["plays", "listeners", "songs"], list(periods), "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("plays").alias("plays"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(sketch)
                for sketch in ("listeners", "songs")
            ),
        )
    )


def estimate_length_quantiles(
    events: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of played song length per location and level."""
    quantiles = F.percentile_approx("length", [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        events.filter(is_play() & F.isnotnull("length"))
        .groupBy("location", "level")
        .agg(
            F.count("*").alias("plays"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        )
    )


def find_heavy_hitter_songs(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find songs estimated to account for at least `min_share` of plays. The error is at most 0.022% of all plays.

    Each task shuffles one sketch instead of its rows. Sketches are merged in two stages, so no single task has
    to merge the sketches from every partition.
    """
    # The sketch takes a single string, so prefix the key with the artist name's length to split it again later.
    song_key = F.concat(
        F.char_length("artist").cast("string"), F.lit(":"), "artist", "song"
    )
    artist_and_song = F.expr("substring(item, instr(item, ':') + 1)")
    artist_length = F.substring_index("item", ":", 1).cast("int")
    return (
        events.filter(is_play() & all_not_null("artist", "song"))
        .select(
            song_key.alias("item"),
            (F.spark_partition_id() % _SKETCH_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("plays"),
            F.expr(f"approx_top_k_accumulate(item, {_TRACKED_SONGS}) AS sketch"),
        )
        # Group by a constant: a global aggregate would fail on empty input, as combining zero sketches is an error.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("plays").alias("total_plays"),
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_SONGS}) AS sketch"),
        )
        .selectExpr(
            "total_plays", f"inline(approx_top_k_estimate(sketch, {_TRACKED_SONGS}))"
        )
        .filter(F.col("count") >= min_share * F.col("total_plays"))
        .select(
            F.left(artist_and_song, artist_length).alias("artist"),
            F.substr(artist_and_song, artist_length + 1).alias("song"),
            F.col("count").alias("plays"),
            "total_plays",
        )
    )


def sample_by_user(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for a sampled fraction of users.

    Selection depends only on the user id and seed, so it is consistent across runs and tables.
    """
    return df.filter(deterministic_uniform(seed, "user_id") < fraction)
