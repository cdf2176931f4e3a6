"""Test the error thresholds for staging loads. The malformed records are synthetic."""

from __future__ import annotations

import pytest

from playmart.plans.staging import (
    LOAD_DELIVERIES,
    LOAD_ERRORS,
    RejectedDeliveryError,
    stage_sources,
)
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.sources.parsing import SONG_FORMAT, Source, log_format
from tests.samples import LOG_PATHS, make_log_line, records, make_song_file
from tests.support import assert_same_rows


def test_delivery_is_accepted_with_249_invalid_song_files_and_rejected_with_250(
    spark, warehouse
):
    deliveries = [make_song_file(song_id="kept"), "", *["{"] * 249], [
        make_song_file(song_id="lost"),
        *['{"year": 1.5}'] * 250,
    ]
    stage_sources(warehouse, [Source(records(spark, *deliveries), SONG_FORMAT)])

    assert_same_rows(
        warehouse.table(STAGING_SONGS).read().select("song_id"), [("kept",)]
    )
    delivery_statuses = (
        warehouse.table(LOAD_DELIVERIES)
        .read()
        .select("delivery_id", "records", "bad_records", "accepted")
    )
    assert_same_rows(delivery_statuses, [(0, 250, 249, True), (1, 251, 250, False)])
    assert warehouse.table(LOAD_ERRORS).read().count() == 499


def test_one_invalid_log_line_rejects_only_its_delivery(spark, warehouse):
    deliveries = [make_log_line(ts=1), make_log_line(ts=2, song="x" * 257)], [
        make_log_line(ts=3),
        make_log_line(ts=3),
    ]
    (load_result,) = stage_sources(
        warehouse, [Source(records(spark, *deliveries), log_format(LOG_PATHS))]
    )

    assert load_result.refused_deliveries == 1
    assert_same_rows(warehouse.table(STAGING_EVENTS).read().select("ts"), [(3,), (3,)])


def test_forged_end_of_record_sentinel_is_rejected(spark, warehouse):
    forged_record = '{"song":"a"},{"\\u0000end of record":""}]} not json'
    (load_result,) = stage_sources(
        warehouse, [Source(records(spark, [forged_record]), log_format(LOG_PATHS))]
    )
    assert_same_rows(load_result.errors.rows.select("reason"), [("json",)])


def test_strict_load_aborts_on_rejected_delivery_and_persists_errors(spark, warehouse):
    warehouse.reset()
    logs = Source(
        records(spark, [make_log_line()], ["not json"]), log_format(LOG_PATHS)
    )
    with pytest.raises(RejectedDeliveryError, match="staging_events: 1 bad records"):
        stage_sources(
            warehouse,
            [logs, Source(records(spark, [make_song_file()]), SONG_FORMAT)],
            strict=True,
        )

    for spec in (STAGING_EVENTS, STAGING_SONGS):
        assert warehouse.table(spec).read().isEmpty()
        assert not warehouse.table(spec).unused_folders()
    assert_same_rows(
        warehouse.table(LOAD_ERRORS).read().select("reason", "text"),
        [("json", "not json")],
    )
