"""Test raw JSON ingestion jobs against reference implementations: Python for staging, SQL for the star schema."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from playmart.catalog import plain_sql
from playmart.plans import jobs
from playmart.plans.staging import stage_sources
from playmart.quality import jobs as quality
from playmart.schemas import (
    DIMENSION_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
)
from playmart.sources.folders import read_song_folder
from playmart.sources.parsing import SONG_FORMAT, log_format
from tests import plain_python, samples
from tests.support import assert_same_rows, query, read_rows

FORMATS = {"log_lines": log_format(samples.LOG_PATHS), "song_files": SONG_FORMAT}


@pytest.fixture
def loads(any_tables) -> dict[str, plain_python.LoadResult]:
    return {
        source: plain_python.load(read_rows(any_tables, source), fmt)
        for source, fmt in FORMATS.items()
    }


@pytest.fixture
def staged_folder(loads, tmp_path) -> str:
    """Write a dataset whose staging tables contain the rows accepted by the reference loader."""
    rows_by_table = {
        fmt.table.name: [
            dict(zip(fmt.table.names, row, strict=True)) for row in loads[source].rows
        ]
        for source, fmt in FORMATS.items()
    }
    return samples.write_dataset(tmp_path / "staged", **rows_by_table)


@pytest.fixture
def statuses(staged_folder) -> dict[str, str]:
    """Return the expected status of each insert in a full ETL run."""
    return {
        name: status
        for name, status, *_ in query(
            staged_folder, plain_sql(jobs.etl_stop_on_null_key)
        )
    }


@pytest.fixture
def unbroken(loads, staged_folder, statuses) -> dict[str, list[tuple]]:
    """Return the expected rows of each table after one uninterrupted ETL run."""
    return {fmt.table.name: loads[source].rows for source, fmt in FORMATS.items()} | {
        name: (
            query(staged_folder, plain_sql(getattr(jobs, f"rebuild_{name}")))
            if status == "ok"
            else []
        )
        for name, status in statuses.items()
    }


def assert_star_tables_equal(warehouse, expected):
    assert_same_rows(
        warehouse.table(SONGPLAYS).read().drop("songplay_id"),
        [row[1:] for row in expected["songplays"]],
    )
    for spec in DIMENSION_TABLES:
        assert_same_rows(warehouse.table(spec).read(), expected[spec.name])


def test_load_staging_events(spark, any_tables, loads):
    staged_df = jobs.load_staging_events(spark, any_tables)
    assert dict(staged_df.dtypes) == STAGING_EVENTS.columns
    assert_same_rows(staged_df, loads["log_lines"].rows)


def test_load_staging_songs(spark, any_tables, loads):
    staged_df = jobs.load_staging_songs(spark, any_tables)
    assert dict(staged_df.dtypes) == STAGING_SONGS.columns
    assert_same_rows(staged_df, loads["song_files"].rows)


def test_load_songs_from_small_files_matches_reference(
    spark, tables, warehouse, tmp_path
):
    records = read_rows(tables, "song_files")
    for record in records:
        file = (
            tmp_path
            / "songs"
            / f"delivery-{record['delivery_id']}"
            / f"{record['file_path']}.{record['file_id']}"
        )
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes((record["file_text"] or "").encode())
    stage_sources(
        warehouse, [read_song_folder(spark, f"{tmp_path}/songs", r"/delivery-(\d+)/")]
    )
    assert len(records) > 100
    assert_same_rows(
        warehouse.table(STAGING_SONGS).read(),
        plain_python.load(records, SONG_FORMAT).rows,
    )


def test_load_staging_both(spark, any_tables, loads):
    expected = []
    for source, fmt in FORMATS.items():
        row_count = len(read_rows(any_tables, fmt.table.name)) + len(loads[source].rows)
        expected += [
            (fmt.table.name, *delivery, row_count)
            for delivery in loads[source].deliveries
        ]
    assert_same_rows(jobs.load_staging_both(spark, any_tables), expected)


def test_load_error_log(spark, any_tables, loads, warehouse):
    expected = [
        (source, *error) for source, result in loads.items() for error in result.errors
    ]
    assert_same_rows(
        quality.load_error_log(spark, any_tables, warehouse.location), expected
    )
    raw_texts = {
        (source, row[0]): row[3]
        for source in FORMATS
        for row in query(any_tables, f"FROM {source}")
    }
    quarantined = warehouse.table(quality.QUARANTINE).read().collect()
    assert all(row.text == raw_texts[row.source, row.record_id] for row in quarantined)


def test_truncated_song_values(spark, any_tables):
    expected = []
    for file_id, text in query(any_tables, "SELECT file_id, file_text FROM song_files"):
        song = json.loads(text) if plain_python.members(text) else {}
        for column in STAGING_SONGS.text_columns:
            if (
                isinstance(value := song.get(column), str)
                and (truncated := plain_python.cut(value)) != value
            ):
                expected.append(
                    (
                        file_id,
                        column,
                        truncated,
                        len(value.encode()),
                        len(truncated.encode()),
                    )
                )
    assert_same_rows(quality.truncated_song_values(spark, any_tables), expected)


def test_raw_field_census(spark, any_tables):
    object_counts = Counter()
    deliveries_by_field = defaultdict(list)
    for source in FORMATS:
        for _, delivery_id, _, text in query(any_tables, f"FROM {source}"):
            fields = plain_python.members(text)
            object_counts[source] += fields is not None
            for field in fields or ():
                deliveries_by_field[source, field].append(delivery_id)
    expected = [
        (
            source,
            field,
            len(ids),
            len(set(ids)),
            len(ids) / object_counts[source],
            field in FORMATS[source].fields,
        )
        for (source, field), ids in deliveries_by_field.items()
    ]
    assert_same_rows(quality.raw_field_census(spark, any_tables), expected)
