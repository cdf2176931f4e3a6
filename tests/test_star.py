"""Tests for the five star schema inserts and the full refreshes."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from playmart.functions.clock import DAY, start_of_day_millis
from playmart.plans import jobs, refresh, star
from playmart.plans.etl import load_star_schema, insert_new_rows
from playmart.schemas import SONGPLAYS, STAR_TABLES, USERS, PENDING_PLAYS
from playmart.sources.datasets import Dataset
from playmart.storage.tables import MissingValueError
from tests.samples import (
    CATALOG,
    EVENTS,
    NOON,
    make_event,
    make_df,
    make_catalog_entry,
    make_songplay,
    write_dataset,
)
from tests.support import assert_same_rows, query

NEW_PLAYS_SQL = """
    SELECT ts, user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM staging_events e
    JOIN staging_songs s ON (s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
    ANTI JOIN dw_songplays p ON (p.start_time = e.ts AND p.user_id = e.user_id AND p.session_id = e.session_id)
    WHERE page = 'NextSong'
"""


def add_to_staging(warehouse, events=(), catalog=()):
    warehouse.ensure(EVENTS).append(make_df(warehouse.spark, EVENTS, list(events)))
    warehouse.ensure(CATALOG).append(make_df(warehouse.spark, CATALOG, list(catalog)))


def test_insert_songplays(spark, any_tables, warehouse):
    existing_rows = query(any_tables, "FROM dw_songplays")
    new_rows = query(any_tables, NEW_PLAYS_SQL)
    should_commit = all(row[1] is not None and row[5] is not None for row in new_rows)

    result_rows = jobs.insert_songplays(spark, any_tables, warehouse.location).collect()
    assert_same_rows(
        [row[1:] for row in result_rows], [(*row, should_commit) for row in new_rows]
    )
    assert all((row.songplay_id is not None) == should_commit for row in result_rows)
    table_rows = warehouse.table(SONGPLAYS).read().collect()
    assert_same_rows(
        table_rows, existing_rows + [row[:-1] for row in result_rows if should_commit]
    )
    assert len({row.songplay_id for row in table_rows}) == len(table_rows)


def test_new_ids_are_non_negative_when_all_existing_ids_are_negative(spark, tmp_path):
    rows = {
        "staging_events": [make_event(ts=1)] * 3,
        "staging_songs": [make_catalog_entry()],
        "dw_songplays": [make_songplay(songplay_id=-9)],
    }
    ids = {
        row.songplay_id
        for row in jobs.insert_songplays(
            spark, write_dataset(tmp_path, **rows)
        ).collect()
    }
    assert len(ids) == 3 and min(ids) >= 0


def test_catalog_join_requires_exact_match_and_fans_out_on_duplicate_keys(spark):
    unmatched_events = [
        make_event(song="tide"),
        make_event(artist="Ola "),
        make_event(length=200.00001),
        make_event(song=None),
        make_event(page="Home"),
    ]
    catalog = [
        make_catalog_entry(),
        make_catalog_entry(song_id="S2"),
        make_catalog_entry(title=None),
    ]
    joined_df = star.songplays(
        make_df(spark, EVENTS, [make_event(), make_event(), *unmatched_events]),
        make_df(spark, CATALOG, catalog),
    )
    assert_same_rows(joined_df.select("song_id"), [("S1",), ("S1",), ("S2",), ("S2",)])


def test_late_arriving_song_backfills_plays_but_second_match_skips_loaded_keys(
    warehouse,
):
    add_to_staging(
        warehouse,
        [make_event(), make_event(ts=NOON + 1, song="Late"), make_event(ts=None)],
        [make_catalog_entry()],
    )
    assert insert_new_rows(warehouse, SONGPLAYS).count == 2

    add_to_staging(
        warehouse,
        catalog=[
            make_catalog_entry(song_id="S2"),
            make_catalog_entry(song_id="S3", title="Late"),
        ],
    )
    inserted_df = insert_new_rows(warehouse, SONGPLAYS).rows.select(
        "start_time", "song_id"
    )
    assert_same_rows(inserted_df, [(NOON + 1, "S3"), (None, "S1"), (None, "S2")])


def test_dimensions_insert_distinct_rows_for_new_keys_and_skip_existing_keys(warehouse):
    add_to_staging(
        warehouse,
        [
            make_event(),
            make_event(),
            make_event(level="paid"),
            make_event(user_id=2, page="Home", ts=5),
        ],
        [make_catalog_entry()],
    )
    assert [result.offered_rows for result in load_star_schema(warehouse)] == [
        3,
        2,
        1,
        1,
        2,
    ]

    add_to_staging(
        warehouse,
        [make_event(first_name="Anna")],
        [make_catalog_entry(year=2001, artist_location="Aby")],
    )
    assert [
        (result.status, result.offered_rows) for result in load_star_schema(warehouse)
    ] == [("ok", 0)] * 5


def test_incremental_load_skips_older_events_but_uses_full_catalog(warehouse):
    today = date(2021, 3, 1)
    add_to_staging(
        warehouse,
        [make_event(), make_event(ts=NOON + 1, user_id=2, load_date=today)],
        [make_catalog_entry()],
    )
    assert [
        result.offered_rows for result in load_star_schema(warehouse, since=today)
    ] == [1] * 5
    assert_same_rows(
        warehouse.table(SONGPLAYS).read().select("user_id", "song_id"), [(2, "S1")]
    )


def test_incremental_load_backfills_plays_for_late_arriving_songs(warehouse):
    add_to_staging(
        warehouse,
        [make_event(), make_event(ts=1, song="Late"), make_event(ts=2, song="Later")],
        [make_catalog_entry()],
    )
    load_star_schema(warehouse)
    for load_date, title in [(date(2021, 3, 1), "Late"), (date(2021, 3, 2), "Later")]:
        add_to_staging(
            warehouse,
            catalog=[
                make_catalog_entry(song_id=title, title=title, load_date=load_date)
            ],
        )
        load_star_schema(warehouse, since=load_date)
    plays_df = warehouse.table(SONGPLAYS).read().select("start_time", "song_id")
    assert_same_rows(plays_df, [(NOON, "S1"), (1, "Late"), (2, "Later")])
    assert_same_rows(warehouse.table(PENDING_PLAYS).read().select("song"), [("Later",)])


def test_job_reads_new_input_when_warehouse_location_is_reused(
    spark, warehouse, tmp_path
):
    for num_events in (1, 2):
        input_dir = write_dataset(
            tmp_path / f"input-{num_events}",
            staging_events=[make_event(ts=ts) for ts in range(num_events)],
        )
        assert_same_rows(
            jobs.insert_time(spark, input_dir, warehouse.location).select("start_time"),
            [(num_events - 1,)],
        )


def test_large_staging_is_profiled_once_and_scanned_once_per_table(
    spark, awkward_tables, warehouse, at_scale
):
    dataset = Dataset(spark, awkward_tables)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    staging_data = star.StagingData(
        dataset.events.mapInArrow(count_rows_read, dataset.events.schema),
        dataset.catalog,
    )
    load_star_schema(
        dataset.warehouse(warehouse.location, *STAR_TABLES), staged=staging_data
    )
    assert rows_read.value == 4 * dataset.events.count()


def test_null_key_fails_initial_insert_and_is_skipped_once_table_has_rows(
    spark, warehouse
):
    add_to_staging(warehouse, [make_event(user_id=None), make_event(user_id=2)])
    with pytest.raises(
        MissingValueError, match="users: 1 of 2 rows have a null in user_id"
    ):
        insert_new_rows(warehouse, USERS)

    warehouse.table(USERS).append(make_df(spark, USERS, [{"user_id": 9}]))
    assert_same_rows(insert_new_rows(warehouse, USERS).rows.select("user_id"), [(2,)])


def test_failed_insert_stops_load_and_keeps_earlier_commits(warehouse):
    add_to_staging(
        warehouse,
        [make_event()],
        [make_catalog_entry(), make_catalog_entry(song_id=None, title="Other")],
    )
    results = load_star_schema(warehouse)

    assert [result.status for result in results] == [
        "ok",
        "ok",
        "failed",
        "skipped",
        "skipped",
    ]
    assert results[2].null_columns == ["song_id"]
    assert [warehouse.table(spec).read().count() for spec in STAR_TABLES] == [
        1,
        1,
        0,
        0,
        0,
    ]
    assert not any(warehouse.table(spec).unused_folders() for spec in STAR_TABLES)


def test_time_dimension_uses_utc_and_truncates_toward_zero(spark):
    new_year = start_of_day_millis(date(2021, 1, 1))
    sunday = start_of_day_millis(date(2018, 11, 11))
    expected = [
        (new_year, 0, 1, 53, 1, 2021, 5),
        (sunday + DAY - 1, 23, 11, 45, 11, 2018, 0),
        (-500, 0, 1, 1, 1, 1970, 4),
        (-1500, 23, 31, 1, 12, 1969, 3),
    ]
    assert_same_rows(
        star.time(make_df(spark, EVENTS, [make_event(ts=row[0]) for row in expected])),
        expected,
    )


def test_refresh_overwrites_target_and_quarantine_and_removes_scratch_files(
    spark, warehouse
):
    events_df = make_df(
        spark,
        EVENTS,
        [
            make_event(),
            make_event(),
            make_event(ts=None),
            make_event(user_id=None),
            make_event(session_id=None),
        ],
    )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.iterdir())
    for _ in range(2):
        refresh.refresh_songplays(
            warehouse, events_df, make_df(spark, CATALOG, [make_catalog_entry()])
        )

    assert set(scratch_dir.iterdir()) == paths_before
    facts_df = warehouse.table(SONGPLAYS).read().select("songplay_id", "start_time")
    assert_same_rows(facts_df, [(0, None), (1, NOON), (2, NOON)])
    quarantined_df = (
        warehouse.table(refresh.SONGPLAYS_QUARANTINE)
        .read()
        .select("user_id", "session_id")
    )
    assert_same_rows(quarantined_df, [(None, "1"), (1, None)])


@pytest.mark.parametrize(
    ("job", "side_output", "rows"),
    [
        (
            jobs.rebuild_users,
            refresh.USERS_QUARANTINE,
            "staging_events WHERE page = 'NextSong' AND user_id IS NULL",
        ),
        (
            jobs.rebuild_songs,
            refresh.SONGS_QUARANTINE,
            "staging_songs WHERE song_id IS NULL",
        ),
        (
            jobs.rebuild_artists,
            refresh.ARTISTS_QUARANTINE,
            "staging_songs WHERE artist_id IS NULL",
        ),
        (jobs.rebuild_time, refresh.TIME_QUARANTINE, "staging_events WHERE ts IS NULL"),
        (
            jobs.backfill_songplays_by_day,
            refresh.BACKFILL_QUARANTINE,
            "staging_events WHERE ts IS NULL OR user_id IS NULL OR session_id IS NULL",
        ),
    ],
    ids=["users", "songs", "artists", "time", "backfill"],
)
def test_rows_with_null_keys_are_quarantined_with_all_columns(
    spark, awkward_tables, warehouse, job, side_output, rows
):
    job(spark, awkward_tables, warehouse.location)
    expected = query(
        awkward_tables, f"SELECT {', '.join(side_output.names)} FROM {rows}"
    )
    assert expected
    assert_same_rows(warehouse.table(side_output).read(), expected)
