"""Evaluate models on held-out data after the cutoff, which must not leak into training."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from playmart.functions.clock import DAY, HOUR, start_of_day_millis
from playmart.models import embeddings, jobs
from playmart.models.embeddings import train_song_embeddings
from playmart.models.forecast import forecast_week
from playmart.models.lapse import predict_churn_risk
from playmart.schemas import SONGPLAYS
from playmart.sources.datasets import Dataset
from tests.samples import (
    FIRST_DAY,
    make_df,
    make_genre_playlists,
    make_songplay,
    make_sessions,
    write_dataset,
)
from tests.support import assert_same_rows, query, settings

EDGE_CASE_CUTOFF = start_of_day_millis(FIRST_DAY + timedelta(31))


def get_songs_by_user(folder: str, condition: str) -> dict[int, set[str]]:
    statement = f"SELECT user_id, list(song_id) FROM dw_songplays WHERE song_id IS NOT NULL AND {condition} GROUP BY 1"
    return {user: set(songs) for user, songs in query(folder, statement)}


def get_validated_recommendations(
    spark, folder: str, cutoff: date
) -> dict[int, set[str]]:
    """Return each user's recommendations, asserting that they are complete, new to the user and ranked by score."""
    history = get_songs_by_user(folder, f"start_time < {start_of_day_millis(cutoff)}")
    known_songs = set().union(*history.values())
    recs_by_user = defaultdict(list)
    for row in sorted(jobs.recommend_songs(spark, folder, cutoff).collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= history.keys()
    for user, songs in history.items():
        scores = [row.score for row in recs_by_user[user]]
        assert [row.rank for row in recs_by_user[user]] == list(
            range(1, min(10, len(known_songs) - len(songs)) + 1)
        )
        assert len(
            {row.song_id for row in recs_by_user[user]} & known_songs - songs
        ) == len(scores)
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
    return {user: {row.song_id for row in rows} for user, rows in recs_by_user.items()}


def test_recommendations_are_complete_when_users_have_played_most_songs(
    spark, awkward_tables, at_scale
):
    assert (
        min(
            map(
                len,
                get_validated_recommendations(
                    spark, awkward_tables, FIRST_DAY + timedelta(31)
                ).values(),
            )
        )
        < 10
    )


def test_recommendations_outperform_popularity_baseline(spark, large_tables):
    cutoff = date(2020, 11, 30)
    history, holdout = (
        get_songs_by_user(
            large_tables, f"start_time {op} {start_of_day_millis(cutoff)}"
        )
        for op in ("<", ">=")
    )
    listener_counts = Counter(song for songs in history.values() for song in songs)
    ranking = sorted(listener_counts, key=lambda song: (-listener_counts[song], song))
    baseline = {
        user: [s for s in ranking[: len(songs) + 10] if s not in songs][:10]
        for user, songs in history.items()
    }

    def count_hits(recs_by_user) -> int:
        return sum(
            not holdout.get(user, set()).isdisjoint(songs)
            for user, songs in recs_by_user.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, large_tables, cutoff)
    ) >= 1.2 * count_hits(baseline)


def test_churn_risk_ranks_churned_users_above_retained_users(spark, large_tables):
    rows = jobs.predict_lapse(spark, large_tables).collect()
    churned, retained = (
        np.array([row.risk for row in rows if row.lapsed == label])
        for label in (True, False)
    )
    assert (np.sign(churned[:, None] - retained).mean() + 1) / 2 >= 0.7


def test_churn_labels_are_exact_and_do_not_leak_into_risk_scores(spark, awkward_tables):
    events = Dataset(spark, awkward_tables).events
    cutoff = EDGE_CASE_CUTOFF
    events = events.filter(f"user_id NOT IN (2, 3, 4) OR ts < {cutoff - 14 * DAY}")
    offsets_by_user = defaultdict(list)
    for row in events.dropna(subset=["user_id", "ts"]).collect():
        offsets_by_user[row.user_id].append(row.ts - cutoff)
    expected = [
        (user, not any(0 <= offset < 14 * DAY for offset in offsets))
        for user, offsets in offsets_by_user.items()
        if any(-28 * DAY <= offset < 0 for offset in offsets)
    ]
    rows = predict_churn_risk(events, cutoff).collect()
    assert_same_rows([(row.user_id, row.lapsed) for row in rows], expected)
    assert len({row.risk for row in rows}) > 1 and all(
        0 <= row.risk <= 1 for row in rows
    )
    assert_same_rows(
        predict_churn_risk(events.filter(F.col("ts") < cutoff), cutoff).drop("lapsed"),
        [row[:2] for row in rows],
    )


def test_forecast_outperforms_best_constant_baseline(spark, large_tables):
    totals = (
        jobs.forecast_hourly_plays(spark, large_tables)
        .groupBy("hour_start")
        .sum("forecast", "actual")
    )
    _, forecast, actual = np.array(totals.collect()).T
    assert (
        np.abs(forecast - actual).mean()
        <= 0.8 * np.abs(np.median(actual) - actual).mean()
    )


def test_forecast_covers_every_location_and_hour_without_leakage(spark, awkward_tables):
    events = Dataset(spark, awkward_tables).events
    cutoff = EDGE_CASE_CUTOFF
    plays = (
        events.filter("page = 'NextSong'").select("location", "ts").dropna().collect()
    )
    actual = Counter((location, ts - ts % HOUR) for location, ts in plays)
    locations = {location for location, ts in plays if ts < cutoff}
    hours = range(cutoff, cutoff + 7 * DAY, HOUR)

    rows = forecast_week(events, cutoff).collect()
    expected = [
        (location, hour, actual[location, hour])
        for location in locations
        for hour in hours
    ]
    assert_same_rows(
        [(row.location, row.hour_start, row.actual) for row in rows], expected
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    history_only_forecast = forecast_week(events.filter(F.col("ts") < cutoff), cutoff)
    assert_same_rows(history_only_forecast.drop("actual"), [row[:3] for row in rows])


def test_segments_have_exact_features_and_form_compact_clusters(spark, any_tables):
    share_exprs = ", ".join(
        f"avg((hour(epoch_ms(start_time)) // 6 = {daypart})::INT)"
        for daypart in range(4)
    )
    statement = f"""SELECT user_id, {share_exprs}, count(*) FILTER (level = 'paid') / count(*)
        FROM dw_songplays WHERE start_time IS NOT NULL GROUP BY user_id"""
    rows = jobs.listener_segments(spark, any_tables).collect()
    assert_same_rows([row[:-1] for row in rows], query(any_tables, statement))
    if len({row[1:-1] for row in rows}) >= 100:
        features = np.array([row[1:-1] for row in rows])
        segments = np.array([row.segment for row in rows])
        assert set(segments) == set(range(6))
        centers = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(6)]
        )
        assert (
            ((features[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1) == segments
        ).mean() >= 0.98
        assert ((features - centers[segments]) ** 2).sum() <= 0.5 * (
            (features - features.mean(axis=0)) ** 2
        ).sum()


def test_nearest_neighbor_embeddings_share_a_genre(spark):
    plays = make_sessions(*make_genre_playlists(genres=12, count=400, seed=0))
    vectors = dict(
        train_song_embeddings(make_df(spark, SONGPLAYS, plays))
        .filter("song_id <> 'hit'")
        .drop("learned")
        .collect()
    )
    matrix = np.array(list(vectors.values()))
    genres = np.array([song.partition("-")[0] for song in vectors])

    assert matrix.shape == (12 * 20, 16) and np.allclose(
        np.linalg.norm(matrix, axis=1), 1, atol=1e-5
    )
    nearest = np.argsort(-matrix @ matrix.T, axis=1)[:, 1:6]
    assert (genres[nearest] == genres[:, None]).mean() > 0.95


def test_als_block_count_is_capped_at_core_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    block_counts = []
    set_blocks = ALS.setNumBlocks
    monkeypatch.setattr(embeddings, "_LINKS_PER_BLOCK", 1)
    monkeypatch.setattr(
        ALS,
        "setNumBlocks",
        lambda als, count: block_counts.append(count) or set_blocks(als, count),
    )
    plays = make_df(
        spark, SONGPLAYS, make_sessions([f"song-{i}" for i in range(4 * cores)])
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(3 * cores)}):
        assert (
            train_song_embeddings(plays, sweeps=1).filter("learned").count()
            == 4 * cores
        )
    assert block_counts == [cores]


def test_every_played_song_has_a_unit_vector(spark, tables):
    rows = jobs.song_embeddings(spark, tables).collect()
    played_songs = query(
        tables, "SELECT DISTINCT song_id FROM dw_songplays WHERE song_id IS NOT NULL"
    )
    assert_same_rows([row[:1] for row in rows], played_songs)
    assert np.allclose(
        np.linalg.norm([row.vector for row in rows], axis=1), 1, atol=1e-5
    )
    assert 0.9 < np.mean([row.learned for row in rows]) < 1


@pytest.mark.parametrize(
    "job",
    [
        jobs.recommend_songs,
        jobs.predict_lapse,
        jobs.forecast_hourly_plays,
        jobs.song_embeddings,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_single_listener_is_assigned_a_segment(spark, tmp_path):
    segments = jobs.listener_segments(
        spark, write_dataset(tmp_path, dw_songplays=[make_songplay(level=None)])
    )
    assert_same_rows(segments, [(1, 0.0, 0.0, 1.0, 0.0, 0.0, 0)])
