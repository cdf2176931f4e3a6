"""Tests that streams process each row exactly once, regardless of restarts and micro-batch boundaries."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playmart.catalog import all_jobs, plain_sql
from playmart.functions.clock import DAY, HOUR, MINUTE, start_of_day_millis
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, STAR_TABLES
from playmart.sources.parsing import log_format
from playmart.storage.tables import Table
from playmart.streaming import charts, jobs, loading, users
from playmart.streaming.replay import replay
from tests import plain_python
from tests.samples import EVENTS, FIRST_DAY, LOG_PATHS, NOON, make_event, make_df
from tests.support import assert_matches_sql, assert_same_rows, query

STREAMS = {
    name: job
    for name, job in all_jobs().items()
    if name.startswith("stream_") and plain_sql(job)
}

SIDE_OUTPUTS = {
    jobs.stream_songplays: (
        loading.STREAMED_QUARANTINE,
        """SELECT ts, user_id, level, song_id, artist_id, session_id, location, user_agent
        FROM staging_events JOIN staging_songs ON (title = song AND artist_name = artist AND duration = length)
        WHERE page = 'NextSong' AND (ts IS NULL OR user_id IS NULL OR session_id IS NULL)""",
    ),
    jobs.stream_hourly_plays: (
        charts.TOO_LATE_PLAYS,
        """SELECT user_id, session_id, ts, level, load_date FROM staging_events
        WHERE page = 'NextSong' AND load_date - epoch_ms(ts)::DATE > 3""",
    ),
}


def write_partial_dataset(source_dir: str, target_dir: Path, tenths: int) -> str:
    """Write the dataset with a subset of its streamed rows, omitting some from included loads and all from later ones."""
    target_dir.mkdir()
    for file in Path(source_dir).iterdir():
        if file.stem in ("staging_events", "log_lines"):
            table = pq.read_table(file)
            table = table.sort_by(
                "line_id" if file.stem == "log_lines" else "load_date"
            )[: len(table) * tenths // 10]
            pq.write_table(
                table.filter(np.arange(len(table)) % 10 < tenths),
                target_dir / file.name,
            )
        else:
            (target_dir / file.name).symlink_to(file)
    return str(target_dir)


def crash_and_resume(spark, job, input_dir, warehouse):
    """Crash the job after a partial commit, then resume it and return its final result.

    The crash occurs once one table has committed the second batch, before the other tables and the checkpoint do.
    The source grows before the stream is resumed, and again after it has finished.
    """
    initial_dir, expanded_dir = (
        write_partial_dataset(
            input_dir, Path(f"{warehouse.location}-input-{tenths}"), tenths
        )
        for tenths in (6, 9)
    )
    original_commit = Table._commit

    def commit_and_crash(table, write, mark, outdated):
        original_commit(table, write, mark, outdated)
        if mark and mark.step >= 1:
            raise RuntimeError("power cut")
        return write

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "_commit", commit_and_crash)
        job(spark, initial_dir, warehouse.location)
    assert not spark.streams.active
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "replay", partial(replay, batches=1))
        job(spark, expanded_dir, warehouse.location)
        return job(spark, input_dir, warehouse.location)


def replay_days(
    spark, warehouse, start_query, *batches: list[dict], name: str = "first"
):
    """Replay each list of events as one micro-batch, with load dates ten days apart."""
    rows = [
        row | {"load_date": FIRST_DAY + timedelta(10 * batch_index)}
        for batch_index, batch in enumerate(batches)
        for row in batch
    ]
    replay(
        warehouse,
        name,
        [make_df(spark, EVENTS, rows)],
        F.unix_date("load_date"),
        [start_query],
        batches=len(batches),
    )


@pytest.mark.parametrize("folder", ["tables", "empty_tables"])
@pytest.mark.parametrize("job", STREAMS.values(), ids=STREAMS)
def test_stream_matches_reference_sql(spark, job, folder, request):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, folder), folder, plain_sql(job))


@pytest.mark.parametrize("job", STREAMS.values(), ids=STREAMS)
def test_stream_matches_reference_sql_after_crash_and_source_growth(
    spark, job, awkward_tables, warehouse, at_scale
):
    assert_matches_sql(
        crash_and_resume(spark, job, awkward_tables, warehouse),
        awkward_tables,
        plain_sql(job),
    )
    if job in SIDE_OUTPUTS:
        spec, reference_sql = SIDE_OUTPUTS[job]
        assert_same_rows(
            warehouse.table(spec).read(), query(awkward_tables, reference_sql)
        )


@pytest.mark.parametrize("folder", ["tables", "awkward_tables"])
def test_log_ingest_stages_valid_lines_and_quarantines_invalid_lines_after_crash(
    spark, folder, warehouse, request
):
    folder = request.getfixturevalue(folder)
    lines = dict(query(folder, "SELECT line_id, line_text FROM log_lines"))
    parse_results = {
        line_id: plain_python.parse_record(text, log_format(LOG_PATHS))
        for line_id, text in lines.items()
    }
    valid_rows = [
        (line_id, *row) for line_id, (_, _, row) in parse_results.items() if row
    ]
    invalid_rows = [
        (line_id, status, lines[line_id])
        for line_id, (status, _, _) in parse_results.items()
        if status not in ("good", "blank")
    ]

    assert_same_rows(
        crash_and_resume(spark, jobs.stream_log_ingest, folder, warehouse), valid_rows
    )
    assert_same_rows(
        warehouse.table(loading.STREAMED_ERRORS)
        .read()
        .select("record_id", "reason", "text"),
        invalid_rows,
    )


def test_streamed_star_schema_matches_full_rebuild_from_staging(
    spark, awkward_tables, warehouse
):
    summary_df = crash_and_resume(spark, jobs.stream_etl_run, awkward_tables, warehouse)
    counts_by_table = {name: counts for name, *counts in summary_df.collect()}
    lines = query(awkward_tables, "SELECT line_text FROM log_lines")
    parse_results = [
        plain_python.parse_record(text, log_format(LOG_PATHS)) for (text,) in lines
    ]
    assert_same_rows(
        warehouse.table(STAGING_EVENTS).read(),
        [row for *_, row in parse_results if row],
    )
    assert (
        counts_by_table["quarantine"]
        == [sum(status not in ("good", "blank") for status, *_ in parse_results)] * 2
    )
    for spec in STAR_TABLES:
        rebuilt_df = all_jobs()[f"rebuild_{spec.name}"](spark, warehouse.location)
        if spec == SONGPLAYS:
            rebuilt_df = (
                rebuilt_df.drop("songplay_id")
                .filter(F.isnotnull("start_time"))
                .distinct()
            )
            assert counts_by_table[spec.name] == [rebuilt_df.count()] * 2
        assert_same_rows(warehouse.table(spec).read().drop("songplay_id"), rebuilt_df)


@pytest.mark.parametrize(
    ("start", "spec"),
    [
        (users.start_user_state, users.USER_STATE),
        (users.start_user_visits, users.USER_VISITS),
    ],
)
def test_single_row_batch_rewrites_only_one_partition(spark, warehouse, start, spec):
    history = [
        make_event(user_id=user_id, ts=NOON + user_id * DAY) for user_id in range(12)
    ]
    replay_days(spark, warehouse, start, history)
    paths_before = set(warehouse.table(spec).paths)
    replay_days(
        spark, warehouse, start, history, [make_event(user_id=3, ts=NOON + 3 * DAY + 1)]
    )
    assert (
        len(paths_before) > 8
        and len(paths_before - set(warehouse.table(spec).paths))
        == warehouse.reclaim()
        == 1
    )


def test_replay_splits_batches_by_row_limit(spark, warehouse):
    events_df = make_df(spark, EVENTS, [make_event(ts=ts) for ts in range(20)])
    replay(
        warehouse,
        "bounded",
        [events_df],
        F.col("ts"),
        [charts.start_too_late_plays],
        batches=1,
        batch_rows=5,
    )
    assert [
        pq.read_table(path).num_rows
        for path in warehouse.table(charts.TOO_LATE_PLAYS).paths
    ] == [5] * 4


def test_late_event_merges_two_visits_across_midnight(spark, warehouse):
    midnight = start_of_day_millis(FIRST_DAY + timedelta(2))
    start_ts = midnight - 20 * MINUTE
    end_ts = midnight + 40 * MINUTE
    next_visit_ts = end_ts + 30 * MINUTE + 1
    batches = [
        make_event(ts=start_ts),
        make_event(ts=end_ts),
        make_event(ts=next_visit_ts),
    ], [make_event(ts=midnight + 10 * MINUTE, page="Home")]
    replay_days(spark, warehouse, users.start_user_visits, *batches)
    visits_df = warehouse.table(users.USER_VISITS).read().drop("user_id", "day")
    assert_same_rows(
        visits_df, [(start_ts, end_ts, 3, 2), (next_visit_ts, next_visit_ts, 1, 1)]
    )


def test_nanosecond_timestamps_do_not_fail_stream(spark, warehouse):
    ts_nanos = NOON * 10**6
    replay_days(
        spark,
        warehouse,
        users.start_user_visits,
        [make_event(ts=ts_nanos)],
        [make_event(ts=ts_nanos + 1)],
    )
    assert_same_rows(
        warehouse.table(users.USER_VISITS).read().select("start_ts", "end_ts"),
        [(ts_nanos, ts_nanos + 1)],
    )


def test_first_batch_of_new_checkpoint_is_not_skipped_as_duplicate(spark, warehouse):
    replay_days(spark, warehouse, charts.start_too_late_plays, [make_event(ts=1)])
    Path(warehouse.location, "_streams").rename(
        Path(warehouse.location, "_retired_streams")
    )
    replay_days(
        spark, warehouse, charts.start_too_late_plays, [make_event(ts=2)], name="second"
    )
    assert_same_rows(
        warehouse.table(charts.TOO_LATE_PLAYS).read().select("ts"), [(1,), (2,)]
    )


def test_future_timestamp_does_not_close_open_hourly_windows(spark, warehouse):
    future_ts = NOON + 365 * DAY
    lateness_cutoff_ts = start_of_day_millis(FIRST_DAY) + 7 * DAY
    batches = [make_event(), make_event(ts=future_ts)], [
        make_event(ts=lateness_cutoff_ts),
        make_event(ts=lateness_cutoff_ts - 1),
    ]
    replay_days(spark, warehouse, charts.start_hourly_plays, *batches)

    counts_df = (
        warehouse.table(charts.HOURLY_PLAYS).read().select("hour_start", "plays")
    )
    assert_same_rows(counts_df, [(NOON, 1), (lateness_cutoff_ts, 1), (future_ts, 1)])


def test_play_is_attributed_to_each_upgrade_in_prior_hour_even_if_upgrades_arrive_late(
    spark, warehouse
):
    plays = [make_event(ts=NOON + offset) for offset in (0, 1, 1, HOUR, HOUR + 1)]
    upgrades = [
        make_event(page="UpgradeDone", ts=NOON + offset) for offset in (0, 1, HOUR + 1)
    ]
    replay_days(spark, warehouse, users.start_plays_after_upgrade, plays, upgrades)
    counts_df = warehouse.table(users.PLAYS_AFTER_UPGRADE).read().drop("user_id", "day")
    assert_same_rows(
        counts_df,
        [(NOON, 2, NOON + 1), (NOON + 1, 2, NOON + HOUR), (NOON + HOUR + 1, 0, None)],
    )
