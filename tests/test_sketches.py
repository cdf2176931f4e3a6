"""Test that approximate results stay within their stated error bounds."""

from __future__ import annotations

import math
import random

import pytest

from playmart.sketches import jobs, summaries
from playmart.sketches.listeners import find_similar_listeners
from playmart.sources.datasets import Dataset
from tests.samples import make_sessions, write_dataset
from tests.support import assert_same_rows, query

SIMILAR_USERS_SQL = """
    WITH heard AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS songs
        FROM (SELECT DISTINCT user_id, song_id FROM dw_songplays WHERE song_id IS NOT NULL) QUALIFY songs >= 10
    )
    SELECT a.user_id, b.user_id, count(*), count(*) / (min(a.songs + b.songs) - count(*)) AS similarity
    FROM heard a JOIN heard b USING (song_id) WHERE a.user_id < b.user_id GROUP BY ALL HAVING similarity >= 0.5
"""


def assert_exact_and_nearly_complete(actual, folder):
    actual, expected = [tuple(row) for row in actual.collect()], set(
        query(folder, SIMILAR_USERS_SQL)
    )
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(expected) - len(actual) <= math.ceil(0.05 * len(expected))


def test_distinct_listener_and_song_counts_per_period_are_within_error_bounds(
    spark, any_tables
):
    exact = {
        (grain, start): counts
        for grain in ("day", "week", "month")
        for start, *counts in query(
            any_tables,
            f"""SELECT date_trunc('{grain}', epoch_ms(start_time))::DATE, count(*), count(DISTINCT user_id),
            count(DISTINCT song_id) FROM dw_songplays WHERE start_time IS NOT NULL GROUP BY 1""",
        )
    }
    estimates = jobs.approx_listeners(spark, any_tables).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        plays, *distinct_counts = exact[row[:2]]
        assert row.plays == plays
        assert [row.listeners, row.songs] == pytest.approx(
            distinct_counts, rel=0.03, abs=1
        )


def test_length_quantiles_are_within_error_bounds(spark, any_tables):
    statement = """SELECT location, level, list(length) FROM staging_events
        WHERE page = 'NextSong' AND length IS NOT NULL GROUP BY ALL"""
    groups = {
        (location, level): lengths
        for location, level, lengths in query(any_tables, statement)
    }
    estimates = jobs.approx_length_quantiles(spark, any_tables).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        lengths = groups[row[:2]]
        assert row.plays == len(lengths) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in lengths
            assert (
                sum(length <= estimate for length in lengths)
                >= (quantile - 0.005) * row.plays
            )
            assert (
                sum(length < estimate for length in lengths)
                <= (quantile + 0.005) * row.plays
            )


def assert_heavy_hitters(actual, counts: dict[tuple[str, str], int]):
    actual, total = actual.collect(), sum(counts.values())
    assert len({row[:2] for row in actual}) == len(actual)
    assert {song for song, plays in counts.items() if plays >= 0.002 * total} <= {
        row[:2] for row in actual
    }
    for row in actual:
        assert row.total_plays == total and counts[row[:2]] >= 0.001 * total
        assert abs(row.plays - counts[row[:2]]) <= 0.0005 * total


def test_heavy_hitters_are_within_error_bounds(spark, any_tables):
    statement = """SELECT (artist, song), count(*) FROM staging_events
        WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL"""
    assert_heavy_hitters(
        jobs.approx_heavy_songs(spark, any_tables), dict(query(any_tables, statement))
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    song_expr = "string(CASE WHEN id % 3 = 0 THEN 0 WHEN id % 300 = 1 THEN 1 WHEN id % 1200 = 2 THEN 2 ELSE id END) AS song"
    events = spark.range(0, 120_000, 1, 2).selectExpr(
        "'NextSong' AS page", "'Ola' AS artist", song_expr
    )
    counts = {
        row[:2]: row[2] for row in events.groupBy("artist", "song").count().collect()
    }
    assert_heavy_hitters(summaries.find_heavy_hitter_songs(events), counts)


def test_similar_listeners_have_high_recall_and_no_false_positives(spark, any_tables):
    assert_exact_and_nearly_complete(
        jobs.approx_similar_listeners(spark, any_tables), any_tables
    )


@pytest.mark.parametrize("crowded", [64, 1], ids=["buckets", "split buckets"])
def test_finds_pairs_at_similarity_threshold_and_identical_libraries(
    spark, tmp_path, crowded
):
    rng = random.Random(0)
    libraries = [[f"ring-{song}" for song in range(10)]] * 8 + [
        [f"ring-{song}" for song in range(9)] + [None]
    ]
    for _ in range(300):
        quarter_size = rng.choice([5, 6, 20])
        songs = [str(song) for song in rng.sample(range(5000), 4 * quarter_size - 1)]
        libraries += [["hit", *songs[:-quarter_size]], ["hit", *songs[quarter_size:]]]
    folder = write_dataset(tmp_path, dw_songplays=make_sessions(*libraries))
    assert len(query(folder, SIMILAR_USERS_SQL)) == 300 + 28
    assert_exact_and_nearly_complete(
        find_similar_listeners(Dataset(spark, folder).songplays, crowded), folder
    )


def test_sample_includes_all_plays_of_sampled_users(spark, any_tables):
    sample = jobs.sample_users(spark, any_tables).collect()
    sampled_user_ids = {row.user_id for row in sample}
    assert_same_rows(
        sample,
        [
            row
            for row in query(any_tables, "FROM dw_songplays")
            if row[2] in sampled_user_ids
        ],
    )


def test_sampling_selects_ten_percent_and_is_deterministic_per_user(spark):
    all_users = spark.range(-100_000, 100_000, 10).toDF("user_id")
    sample = summaries.sample_by_user(all_users).collect()
    assert len(sample) == pytest.approx(2000, abs=130)
    user_subset = all_users.filter("user_id > 0").repartition(3)
    assert_same_rows(
        summaries.sample_by_user(user_subset),
        [row for row in sample if row.user_id > 0],
    )
