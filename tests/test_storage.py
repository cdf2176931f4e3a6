"""Tests for atomic writes and scratch storage of intermediate results."""

from __future__ import annotations

import os
from contextlib import suppress
from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmart.operators.concurrency import run_concurrently
from playmart.plans.jobs import reset_warehouse
from playmart.schemas import USERS, WAREHOUSE_TABLES, define_table
from playmart.sources.datasets import Dataset
from playmart.storage.files import Journal, write_text_atomically
from playmart.storage.scratch import ScratchTable, get_scratch_root
from playmart.storage.tables import (
    ConcurrentWriteError,
    IdempotencyKey,
    TableNotFoundError,
    MissingValueError,
)
from playmart.storage.warehouse import Warehouse
from tests import samples
from tests.support import assert_same_rows

NUMBERS = define_table("numbers", "id bigint", primary_key=("id",), required=("id",))
DATED = define_table("dated", "day date, id bigint", partition_by="day")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_dataframe_keeps_its_snapshot_after_table_is_overwritten(spark, warehouse):
    table = warehouse.ensure(NUMBERS)
    table.append(spark.range(2))
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 10))

    assert ids(snapshot_df) == [0, 0, 1]
    assert ids(warehouse.ensure(NUMBERS).read()) == [10, 10, 11]
    assert len(table.unused_folders()) == 2


def test_columns_are_matched_by_name(spark, warehouse):
    table = warehouse.ensure(define_table("pairs", "a bigint, b string"))
    table.append(spark.sql("SELECT 'x' AS b, 0 AS ignored, 1 AS a"))
    assert_same_rows(table.read(), [(1, "x")])


@pytest.mark.parametrize(
    ("fault", "error", "message"),
    [
        ("NULL", MissingValueError, "1 of 10 rows"),
        ("raise_error('lost')", Exception, "lost"),
    ],
    ids=["null", "failed task"],
)
def test_failed_write_is_rolled_back(spark, warehouse, fault, error, message):
    table = warehouse.ensure(NUMBERS)
    table.append(spark.range(2))
    with pytest.raises(error, match=message):
        table.replace(
            spark.range(0, 10, 1, 1).selectExpr(f"if(id = 9, {fault}, id) AS id")
        )

    assert ids(warehouse.table(NUMBERS).read()) == [0, 1]
    assert not table.unused_folders()


def test_audit_runs_before_commit_and_can_reject_write(spark, warehouse):
    def audit(write):
        assert warehouse.table(NUMBERS).read().isEmpty()
        raise ValueError(ids(write.rows))

    with pytest.raises(ValueError, match=r"\[0, 1\]"):
        Warehouse(spark, warehouse.location, audit).ensure(NUMBERS).append(
            spark.range(2)
        )
    assert warehouse.table(NUMBERS).read().isEmpty()


def test_second_concurrent_writer_is_rejected(spark, warehouse):
    first_writer = warehouse.ensure(NUMBERS)
    second_writer = warehouse.ensure(NUMBERS)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert ids(warehouse.table(NUMBERS).read()) == [0]


def test_table_tracks_last_committed_step_per_writer(spark, warehouse):
    warehouse.ensure(NUMBERS).append(spark.range(0), IdempotencyKey("feed", 3))
    idempotency_keys = [
        IdempotencyKey("feed", 2),
        IdempotencyKey("feed", 3),
        IdempotencyKey("feed", 4),
        IdempotencyKey("other", 0),
        None,
    ]
    assert [warehouse.table(NUMBERS).has(key) for key in idempotency_keys] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_partitions_are_read_and_overwritten_independently(spark, warehouse):
    monday = date(2021, 1, 4)
    tuesday = date(2021, 1, 5)
    table = warehouse.ensure(DATED)
    table.append(
        spark.createDataFrame([(monday, 1), (tuesday, 2), (None, 3)], DATED.ddl)
    )
    assert_same_rows(table.read([None, tuesday]), [(tuesday, 2), (None, 3)])

    table.replace(
        spark.createDataFrame([(None, 4)], DATED.ddl), partitions=[None, tuesday]
    )
    assert_same_rows(table.read(), [(monday, 1), (None, 4)])


def test_rows_are_sorted_within_files_when_sort_by_is_set(spark, warehouse):
    write = warehouse.ensure(define_table("ordered", "id bigint", sort_by="id")).append(
        spark.range(9, 0, -1, 1)
    )
    assert [row.id for row in write.rows.collect()] == list(range(1, 10))


def test_reset_truncates_only_the_standard_warehouse_tables(
    spark, awkward_tables, warehouse
):
    input_contents = {
        file: file.read_bytes() for file in Path(awkward_tables).iterdir()
    }
    Dataset(spark, awkward_tables).warehouse(warehouse.location, USERS)
    warehouse.ensure(NUMBERS).append(spark.range(1))
    warehouse.reset()
    warehouse.reset()

    assert all(
        warehouse.table(spec).stored_spec == spec and not warehouse.table(spec).paths
        for spec in WAREHOUSE_TABLES
    )
    assert ids(warehouse.table(NUMBERS).read()) == [0]
    assert {
        file: file.read_bytes() for file in Path(awkward_tables).iterdir()
    } == input_contents


def test_reclaim_deletes_only_data_replaced_or_aborted_by_current_process(
    spark, warehouse
):
    numbers_table = warehouse.ensure(NUMBERS)
    dated_table = warehouse.ensure(DATED)
    numbers_table.append(spark.range(2))
    numbers_table.replace(spark.range(3))
    numbers_table.abandon(numbers_table.prepare(spark.range(4)))
    pending_write = numbers_table.prepare(spark.range(5))
    spark.range(6).write.parquet(f"{numbers_table.location}/data/write=earlier")
    dated_table.append(
        spark.createDataFrame([(date(2021, 1, 4), 1), (None, 2)], DATED.ddl)
    )
    dated_table.replace(
        spark.createDataFrame([(None, 3)], DATED.ddl), partitions=[None]
    )

    assert (warehouse.reclaim(), warehouse.reclaim()) == (3, 0)
    assert numbers_table.read_all_files().count() == 3 + 5 + 6 and ids(
        dated_table.read_all_files()
    ) == ids(dated_table.read()) == [1, 3]
    assert numbers_table.commit(pending_write).rows.count() == 5
    assert warehouse.unused_folders() == [
        f"{numbers_table.location}/data/write=earlier"
    ]


def test_reset_deletes_table_data_files(spark, awkward_tables, warehouse):
    warehouse.ensure(USERS).append(Dataset(spark, awkward_tables).users)
    warehouse.reset()
    assert not list(Path(warehouse.location).rglob("*.parquet"))


def test_reset_job_drops_materialized_copies_of_all_input_tables(
    spark, warehouse, tmp_path, monkeypatch
):
    rows = samples.generate_edge_case_rows(seed=1)
    rows["dw_users"] = [*rows["dw_users"], rows["dw_users"][0] | {"user_id": None}]
    input_dir = samples.write_dataset(tmp_path / "inputs", **rows)
    original_reset = Warehouse.reset
    row_counts = []
    input_contents = {file: file.read_bytes() for file in Path(input_dir).iterdir()}

    def count_rows_and_reset(self: Warehouse) -> None:
        for spec in WAREHOUSE_TABLES:
            part_files = Path(self.location, spec.name).rglob("*.parquet")
            row_counts.append(
                sum(pq.read_metadata(part_file).num_rows for part_file in part_files)
            )
        original_reset(self)

    monkeypatch.setattr(Warehouse, "reset", count_rows_and_reset)
    assert {
        row.row_count
        for row in reset_warehouse(spark, input_dir, warehouse.location).collect()
    } == {0}
    assert all(row_counts) and row_counts == [
        len(rows[Dataset.input_name(spec)]) for spec in WAREHOUSE_TABLES
    ]
    assert not list(Path(warehouse.location).rglob("*.parquet"))
    assert {
        file: file.read_bytes() for file in Path(input_dir).iterdir()
    } == input_contents


def test_only_one_concurrent_writer_succeeds_even_if_rename_overwrites(spark, tmp_path):
    def try_write(text: str, path: str) -> bool:
        with suppress(FileExistsError):
            write_text_atomically(spark, path, text)
            return True
        return False

    for path in (tmp_path / f"entry-{i}" for i in range(5)):
        succeeded = run_concurrently(
            spark,
            [partial(try_write, str(writer_id), str(path)) for writer_id in range(6)],
        )
        assert sum(succeeded) == 1 and path.read_text() == str(succeeded.index(True))


def test_stale_lock_from_crashed_writer_expires(spark, tmp_path):
    (tmp_path / "_claims").mkdir()
    (tmp_path / "_claims/entry-dead").touch()
    os.utime(tmp_path / "_claims/entry-dead", (0, 0))
    write_text_atomically(spark, str(tmp_path / "entry"), "text")
    assert (tmp_path / "entry").read_text() == "text"


def test_dropped_table_cannot_be_read(warehouse):
    warehouse.ensure(NUMBERS).drop()
    with pytest.raises(TableNotFoundError):
        warehouse.table(NUMBERS).read()


def test_journal_finds_last_entry_at_any_length(spark, tmp_path):
    for length in range(10):
        journal = Journal(spark, str(tmp_path))
        assert (journal.length, journal.last_entry()) == (
            length,
            str(length) if length else None,
        )
        journal.add(str(length + 1))


def test_scratch_table_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with ScratchTable(spark.range(3)) as scratch:
        scratch.replace(scratch.rows.filter("id > 0"), total=F.sum("id"))
        assert scratch.metrics == {"total": 3}
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
