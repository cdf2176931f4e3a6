"""Test shuffle volume and rows per task when the inputs are too large to broadcast."""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.functions.clock import DAY
from playmart.graphs.scenes import detect_song_communities
from playmart.maintenance import compaction
from playmart.maintenance import jobs as maintenance
from playmart.operators import sizes
from playmart.plans import jobs as plans
from playmart.schemas import SONGPLAYS
from playmart.streaming import jobs as streaming
from tests.samples import (
    NOON,
    make_event,
    make_df,
    make_catalog_entry,
    make_songplay,
    make_sessions,
    write_dataset,
)
from tests.support import assert_same_rows, settings, collect_shuffle_metrics

STAGED, STORED = 200, 5


@pytest.fixture
def mostly_new(tmp_path) -> str:
    """Stage ten plays on each of twenty days, with half of the first day's plays already in the fact table."""
    timestamps = [NOON + i // 10 * DAY + i for i in range(STAGED)]
    existing = [
        make_songplay(songplay_id=i, start_time=ts)
        for i, ts in enumerate(timestamps[:STORED])
    ]
    events = [make_event(ts=ts) for ts in timestamps]
    return write_dataset(
        tmp_path,
        staging_events=events,
        staging_songs=[make_catalog_entry()],
        dw_songplays=existing,
    )


def test_incremental_run_shuffles_plays_from_new_days_only_for_catalog_join(
    spark, mostly_new, shuffled
):
    report = plans.etl_incremental_run(spark, mostly_new).filter(
        "table_name = 'songplays'"
    )
    assert_same_rows(report, [("songplays", "ok", STORED, STAGED - STORED, STAGED)])
    assert sorted(shuffled["user_agent"]) == [10, STAGED - STORED]


def test_stream_drops_duplicate_and_existing_plays_in_one_shuffle(
    spark, mostly_new, shuffled
):
    assert streaming.stream_songplays(spark, mostly_new).count() == STAGED - STORED
    assert sum(shuffled["user_agent"]) == 10 + (STAGED - STORED) + STAGED


def test_community_detection_iteration_shuffles_memberships_once_per_direction(
    spark, shuffled
):
    cliques = [[f"{clique}-{song}" for song in range(12)] for clique in range(3)]
    plays = make_sessions(*cliques * 12)
    rows = detect_song_communities(make_df(spark, SONGPLAYS, plays)).collect()
    assert {(row.community_id, row.community_size) for row in rows} == {
        (songs[0], 12) for songs in cliques
    }
    setup_shuffles, iterations = 6, 2
    assert shuffled["*"].count(len(plays)) <= setup_shuffles + 2 * iterations
    assert sum(shuffled["group"]) <= 3 * len(plays)


def test_insert_anti_joins_only_loaded_days_and_keeps_null_timestamps(
    spark, tmp_path, shuffled
):
    existing_ts = [-1, 5 * DAY, 8 * DAY - 1]
    same_day_ts = [-DAY, 6 * DAY - 1]
    other_day_ts = [None, 0, 6 * DAY, 8 * DAY]
    existing = [
        make_songplay(songplay_id=i, start_time=ts)
        for i, ts in enumerate([*existing_ts, None])
    ]
    events = [make_event(ts=ts) for ts in existing_ts + same_day_ts + other_day_ts] * 2
    folder = write_dataset(
        tmp_path,
        staging_events=events,
        staging_songs=[make_catalog_entry()],
        dw_songplays=existing,
    )
    inserted = plans.insert_songplays(spark, folder).select("start_time", "stored")
    assert_same_rows(inserted, [(ts, True) for ts in same_day_ts + other_day_ts] * 2)
    assert sorted(shuffled["user_agent"]) == [
        2 * len(existing_ts + same_day_ts),
        inserted.count(),
    ]


def make_incompressible_catalog(num_songs: int) -> list[dict]:
    """Build catalog entries with hash-based titles that compress poorly."""
    return [
        make_catalog_entry(
            song_id=str(i), title=sha256(str(i).encode()).hexdigest()[:32]
        )
        for i in range(num_songs)
    ]


def test_insert_shuffles_only_plays_of_rare_songs_for_large_catalog_join(
    spark, tmp_path, shuffled
):
    catalog = make_incompressible_catalog(3000)
    played_songs = catalog[:10] * 450 + catalog[10:400]
    events = [
        make_event(ts=ts, song=song["title"], user_agent=f"agent {ts}")
        for ts, song in enumerate(played_songs)
    ]
    folder = write_dataset(
        tmp_path,
        staging_events=events,
        staging_songs=catalog,
        dw_songplays=[make_songplay(start_time=0)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        inserted = plans.insert_songplays(spark, folder).select("start_time", "song_id")
    assert_same_rows(
        inserted, [(ts, song["song_id"]) for ts, song in enumerate(played_songs) if ts]
    )
    num_distinct_songs, num_broadcast_songs = 400, 256
    assert shuffled["user_agent"] == [num_distinct_songs - num_broadcast_songs]


@pytest.mark.parametrize(
    "listings_of_the_hit", [2, 2000], ids=["broadcast", "too_many_to_broadcast"]
)
def test_large_catalog_join_has_same_semantics_for_frequent_and_rare_songs(
    spark, tmp_path, listings_of_the_hit
):
    other_songs = make_incompressible_catalog(3000)
    hot_song_ids = [song["title"] for song in other_songs[:listings_of_the_hit]]
    edge_cases = [
        make_catalog_entry(song_id="zero", duration=-0.0),
        make_catalog_entry(song_id="nan", duration=float("nan")),
        make_catalog_entry(title=None),
    ]
    catalog = (
        other_songs * 2
        + edge_cases
        + [make_catalog_entry(song_id=song_id) for song_id in hot_song_ids]
    )
    frequent_events = [
        make_event(),
        make_event(length=0.0),
        make_event(length=float("nan")),
        make_event(song=None),
        make_event(song="tide"),
    ] * 3
    events = frequent_events + [
        make_event(song=song["title"]) for song in other_songs[:400]
    ]
    folder = write_dataset(tmp_path, staging_events=events, staging_songs=catalog)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        inserted = plans.insert_songplays(spark, folder).select("song_id")
    expected = [*hot_song_ids, "zero", "nan"] * 3 + [
        song["song_id"] for song in other_songs[:400]
    ] * 2
    assert_same_rows(inserted, [(song_id,) for song_id in expected])


def test_load_between_publishes_shuffles_plays_from_new_days_once(
    spark, mostly_new, shuffled
):
    report = maintenance.publish_warehouse(spark, mostly_new).filter(
        "column_name = 'songplay_id'"
    )
    assert_same_rows(report.select("rows_before", "rows_after"), [(STORED, STAGED)])
    assert sum(shuffled["user_agent"]) == 10 + (STAGED - STORED)


def test_published_files_use_zstd_compression(spark, mostly_new, warehouse):
    maintenance.publish_warehouse(spark, mostly_new, warehouse.location)
    footers = map(pq.read_metadata, Path(warehouse.published).rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


@pytest.mark.parametrize(
    ("file_rows", "moved"),
    [([100] * 4, []), ([397, 1, 1, 1], [400]), ([400], [400])],
    ids=["even", "uneven", "one"],
)
def test_input_is_repartitioned_only_if_file_layout_leaves_cores_idle(
    spark, tmp_path, monkeypatch, file_rows, moved
):
    monkeypatch.setattr(sizes, "_SMALLEST_TASK_BYTES", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    for i, count in enumerate(file_rows):
        spark.range(1000 * i, 1000 * i + count, numPartitions=1).write.parquet(
            str(tmp_path), mode="append"
        )
    with settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        repartitioned = sizes.repartition_small_input(
            spark.read.parquet(str(tmp_path)), "id"
        )
        assert [count for _, count in collect_shuffle_metrics(repartitioned)] == moved
        assert repartitioned.count() == sum(file_rows)


def test_compaction_bounds_rows_per_task_and_combines_duplicates_map_side(
    spark, tmp_path, monkeypatch, shuffled
):
    monkeypatch.setattr(compaction, "_ROWS_PER_TASK", 50, raising=False)
    events = (
        [make_event(ts=i) for i in range(1, 1001)]
        + [make_event(ts=0)] * 500
        + [make_event(ts=1)]
    )
    compacted = maintenance.compact_staging_events(
        spark, write_dataset(tmp_path, staging_events=events)
    )
    assert_same_rows(
        compacted.select("ts", "copies"),
        [(0, 500), (1, 2), *((ts, 1) for ts in range(2, 1001))],
    )
    assert (
        max(pq.read_table(file).num_rows for file in compacted.inputFiles()) <= 2 * 50
    )
    assert sorted(shuffled["*"]) == [1, 1001]
