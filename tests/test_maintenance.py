"""Test the warehouse state after maintenance jobs, including reruns and failures."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.maintenance import jobs, merges
from playmart.maintenance.erasure import erase_closed_account_rows
from playmart.maintenance.exports import PLAYS_WIDE, PUBLISHED_TABLES, publish_tables
from playmart.maintenance.gaps import fill_gaps
from playmart.maintenance.history import LEVEL_HISTORY
from playmart.plans.etl import load_star_schema
from playmart.quality.jobs import orphan_keys
from playmart.reports import jobs as reports
from playmart.reports.audience import PLAYS_CUBE
from playmart.schemas import (
    ARTISTS,
    DIMENSION_TABLES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.sketches import jobs as sketches
from playmart.sketches.summaries import DAILY_AUDIENCE, estimate_audience_by_period
from playmart.sources.datasets import Dataset
from playmart.storage.warehouse import Warehouse
from tests.plain_python import calendar_units
from tests.samples import (
    EVENTS,
    make_event,
    make_catalog_entry,
    make_songplay,
    write_dataset,
)
from tests.support import assert_same_rows, read_rows


def read_parquet_column(folder: Path, column: str) -> list:
    return [
        value
        for file in folder.rglob("*.parquet")
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    ]


@pytest.mark.parametrize(
    ("job", "spec", "nothing_to_do"),
    [
        (jobs.upsert_users, USERS, ("action", "unchanged")),
        (jobs.upsert_songs, SONGS, ("action", "unchanged")),
        (jobs.compact_staging_events, STAGING_EVENTS, ("copies", 1)),
        (jobs.compact_songplays, SONGPLAYS, ("copies", 1)),
    ],
    ids=["users", "songs", "events", "songplays"],
)
def test_job_persists_result_and_is_idempotent(
    spark, awkward_tables, warehouse, job, spec, nothing_to_do
):
    first_run_df = job(spark, awkward_tables, warehouse.location)
    second_run_df = job(spark, awkward_tables, warehouse.location)

    column, value = nothing_to_do
    assert {row[column] for row in second_run_df.collect()} == {value}
    assert_same_rows(warehouse.table(spec).read(), first_run_df.select(*spec.names))


def test_failed_merge_leaves_table_unchanged(spark, awkward_tables, warehouse):
    dataset = Dataset(spark, awkward_tables)
    users_table = dataset.warehouse(warehouse.location, USERS).table(USERS)
    with pytest.raises(Exception, match="executor lost"):
        merges.merge_users(
            users_table,
            dataset.events.filter(
                "if(user_id = 2, raise_error('executor lost'), true)"
            ),
        )
    assert_same_rows(warehouse.table(USERS).read(), dataset.users)


def test_export_is_partitioned_by_date_and_idempotent(spark, warehouse, tmp_path):
    plays = [
        make_songplay(songplay_id=i, start_time=ts)
        for i, ts in enumerate([0, 1, -1, None])
    ]
    folder = write_dataset(tmp_path / "input", dw_songplays=plays)
    for _ in range(2):
        jobs.export_plays_wide(spark, folder, warehouse.location)

    export_path = Path(warehouse.published, PLAYS_WIDE.name)
    partitions = sorted(
        path.name.removeprefix("play_date=")
        for path in Path(warehouse.location).rglob("play_date=*")
    )
    assert partitions == ["1969-12-31", "1970-01-01", "__HIVE_DEFAULT_PARTITION__"]
    assert sorted(read_parquet_column(export_path, "songplay_id")) == list(
        range(len(plays))
    )


def test_export_does_not_overwrite_unrelated_folder(spark, empty_tables, warehouse):
    Path(warehouse.published, PLAYS_WIDE.name).mkdir(parents=True)
    with pytest.raises(FileExistsError, match="not a published table"):
        jobs.export_plays_wide(spark, empty_tables, warehouse.location)


def test_published_tables_expose_current_rows_once_to_external_readers(
    spark, any_tables, warehouse
):
    actual = jobs.publish_warehouse(spark, any_tables, warehouse.location).collect()
    expected = []
    for spec in PUBLISHED_TABLES:
        is_input = spec.name != "load_errors"
        input_count = (
            len(read_rows(any_tables, Dataset.input_name(spec))) if is_input else 0
        )
        published = pq.read_table(f"{warehouse.published}/{spec.name}")
        row_counts = input_count, warehouse.table(spec).read().count()
        expected += [
            (spec.name, name, dtype, *row_counts, published[name].null_count)
            for name, dtype in spec.columns.items()
        ]
    assert len(actual) == 67
    assert_same_rows(actual, expected)

    files = set(Path(warehouse.published).rglob("*"))
    publish_tables(warehouse, "again")
    assert set(Path(warehouse.published).rglob("*")) == files
    assert_same_rows(
        spark.sql("SELECT * FROM again.users"), warehouse.table(USERS).read()
    )
    for spec in PUBLISHED_TABLES:
        spark.sql(f"DROP TABLE again.{spec.name}")


def test_interrupted_erasure_resumes_and_purges_rows_from_all_files(
    spark, warehouse, tmp_path
):
    events = [
        make_event(),
        make_event(),
        make_event(page="CloseAccount"),
        make_event(user_id=2),
        make_event(user_id=None),
    ]
    plays = [make_songplay(), make_songplay(songplay_id=1, user_id=2)]
    dataset = Dataset(
        spark,
        write_dataset(tmp_path / "input", staging_events=events, dw_songplays=plays),
    )
    for spec in (EVENTS, SONGPLAYS, USERS):
        warehouse.ensure(spec).append(dataset.read(spec))

    def fail_on_users_write(write):
        assert write.spec != USERS, "power cut"

    with pytest.raises(AssertionError, match="power cut"):
        erase_closed_account_rows(
            Warehouse(spark, warehouse.location, fail_on_users_write)
        )
    for _ in range(2):
        expected_receipts = [
            (1, "staging_events", 3, 2),
            (1, "songplays", 1, 1),
            (1, "users", 0, 0),
        ]
        assert_same_rows(erase_closed_account_rows(warehouse), expected_receipts)
    assert all(
        1 not in read_parquet_column(Path(warehouse.location, spec.name), "user_id")
        for spec in (EVENTS, SONGPLAYS)
    )


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (jobs.merge_artists, ARTISTS),
        (jobs.user_level_history, LEVEL_HISTORY),
        (reports.plays_cube, PLAYS_CUBE),
        (sketches.sample_users, sketches.SONGPLAYS_SAMPLE),
    ],
    ids=["artists", "history", "cube", "sample"],
)
def test_job_result_matches_stored_table(spark, awkward_tables, warehouse, job, spec):
    assert_same_rows(
        job(spark, awkward_tables, warehouse.location).select(*spec.names),
        warehouse.table(spec).read(),
    )


def test_audience_estimates_are_reproducible_from_stored_daily_sketches(
    spark, awkward_tables, warehouse
):
    estimates_df = sketches.approx_listeners(spark, awkward_tables, warehouse.location)
    assert_same_rows(
        estimates_df,
        estimate_audience_by_period(warehouse.table(DAILY_AUDIENCE).read()),
    )


def test_gap_fill_and_load_produce_same_dimensions_in_either_order(spark, tables):
    dataset = Dataset(spark, tables)
    filled_first, inserted_first = (
        dataset.warehouse(None, *STAR_TABLES) for _ in range(2)
    )
    fill_gaps(filled_first, dataset.staged)
    for warehouse in (filled_first, inserted_first):
        load_star_schema(warehouse, staged=dataset.staged)
    fill_gaps(inserted_first, dataset.staged)
    for spec in DIMENSION_TABLES:
        assert_same_rows(
            filled_first.table(spec).read(), inserted_first.table(spec).read()
        )


def test_late_arriving_dimension_row_replaces_placeholder(spark, warehouse, tmp_path):
    jobs.fill_dimension_gaps(
        spark,
        write_dataset(tmp_path / "early", dw_songplays=[make_songplay()]),
        warehouse.location,
    )
    late_folder = write_dataset(
        tmp_path / "later",
        staging_events=[make_event()],
        staging_songs=[make_catalog_entry()],
    )
    load_star_schema(warehouse, staged=Dataset(spark, late_folder).staged)
    for spec, column, value in [
        (USERS, "first_name", "Ann"),
        (SONGS, "title", "Tide"),
        (ARTISTS, "name", "Ola"),
    ]:
        assert_same_rows(warehouse.table(spec).read().select(column), [(value,)])


def test_placeholders_are_inferred_from_plays_and_leave_no_orphan_keys(
    spark, warehouse, tmp_path
):
    plays = [
        make_songplay(songplay_id=0, start_time=-1500, level="paid", artist_id="A2"),
        make_songplay(songplay_id=1, start_time=5, level="free"),
        make_songplay(
            songplay_id=2, start_time=6, level=None, song_id=None, artist_id=None
        ),
        make_songplay(songplay_id=3, start_time=None, user_id=2),
    ]
    folder = write_dataset(
        tmp_path / "input", dw_songplays=plays, dw_users=[{"user_id": 2, "gender": "X"}]
    )
    jobs.fill_dimension_gaps(spark, folder, warehouse.location)

    assert_same_rows(
        warehouse.table(USERS).read(),
        [(1, None, None, None, "free"), (2, None, None, "X", None)],
    )
    assert_same_rows(warehouse.table(SONGS).read(), [("S1", None, "A1", None, None)])
    assert_same_rows(
        warehouse.table(ARTISTS).read().select("artist_id", "name"),
        [("A1", None), ("A2", None)],
    )
    assert_same_rows(warehouse.table(TIME).read(), map(calendar_units, [-1500, 5, 6]))
    assert orphan_keys(spark, warehouse.location).isEmpty()
