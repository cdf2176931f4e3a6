"""Test that retrying tasks that fail midway, as on executor loss, does not affect table contents."""

from __future__ import annotations

from playmart.operators.ids import with_dense_ids, with_surrogate_ids
from playmart.schemas import define_table
from tests.support import assert_same_rows, fail_first_task_attempt, settings

NUMBERED = define_table("numbered", "number bigint, id bigint", required=("number",))


def test_rows_are_written_and_counted_once_after_retry(spark, warehouse):
    table = warehouse.ensure(NUMBERED)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "300"}):
        write_result = table.append(
            with_surrogate_ids(
                fail_first_task_attempt(spark.range(0, 1000, 1, 2)),
                "number",
                table.read(),
            )
        )

    rows = table.read().collect()
    assert write_result.count == len({row.number for row in rows}) == 1000
    assert sorted(row.id for row in rows) == list(range(1000))


def test_dense_ids_have_no_gaps_after_retry(spark):
    result = with_dense_ids(
        fail_first_task_attempt(spark.range(999, -1, -1, 2)), "number", ["id"]
    )
    assert_same_rows(result, [(i, i) for i in range(1000)])
