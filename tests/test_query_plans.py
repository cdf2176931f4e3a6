"""Test physical plan properties that cannot be verified from query results."""

from __future__ import annotations

import re

import pytest

from playmart.plans import star
from playmart.quality import profiles
from playmart.reports import sessions
from playmart.sources.datasets import Dataset
from playmart.sources.parsing import is_valid_record, parse_records
from tests.support import get_physical_plan, settings


@pytest.fixture
def data(spark, tables, at_scale):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "100",
        },
    ):
        yield Dataset(spark, tables)


def find_table_scan(table: str, plan: str) -> str:
    return next(line for line in plan.splitlines() if f"{table}.parquet" in line)


def test_fact_insert_pushes_down_filters_prunes_columns_and_avoids_large_broadcasts(
    data,
):
    plan = get_physical_plan(star.songplays(data.events, data.catalog, data.songplays))
    assert "EqualTo(page,NextSong)" in find_table_scan("staging_events", plan)
    assert "first_name" not in find_table_scan("staging_events", plan)
    assert "GreaterThanOrEqual(start_time" in find_table_scan("dw_songplays", plan)
    assert (
        "struct<start_time:bigint,user_id:bigint,session_id:string>"
        in find_table_scan("dw_songplays", plan)
    )
    assert "Broadcast" not in plan


def test_time_insert_limits_target_scan_to_staged_days(data):
    plan = get_physical_plan(star.time(data.events, data.time))
    assert "GreaterThanOrEqual(start_time" in find_table_scan("dw_time", plan)
    assert "Broadcast" not in plan


def test_parsing_runs_in_jvm_and_is_not_repeated_by_filter(data):
    parsed = parse_records(*data.raw_logs)
    plan = get_physical_plan(parsed.filter(is_valid_record()))
    assert "Python" not in plan
    assert plan.count("from_json") == get_physical_plan(parsed).count("from_json")


@pytest.mark.parametrize(
    "report", [sessions.session_summaries, sessions.skip_rates, profiles.late_arrivals]
)
def test_events_are_shuffled_by_session_once(data, report):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*session_id",
                get_physical_plan(report(data.events)),
            )
        )
        == 1
    )
