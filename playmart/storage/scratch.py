"""Intermediate results, written as Parquet under `spark.checkpoint.dir`.

A written table cuts lineage, outlives any executor and gives the optimizer a true size.
"""

from __future__ import annotations

import tempfile
from contextlib import ExitStack
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playmart.storage.files import ManagedFolder

COMPACT_CODEC = "zstd"
"""The Parquet codec for full table copies, where file size matters more than write speed."""


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    return ManagedFolder(spark, get_scratch_root(spark), f"playmart-{purpose}-")


def write_parquet(
    rows: DataFrame,
    path: str,
    metrics: dict[str, Column],
    partition_by: str | None = None,
    codec: str | None = None,
) -> dict:
    """Write Parquet to a new folder and return the metrics observed during the write, without a second pass."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.parquet(path, partitionBy=partition_by, compression=codec)
    return observation.get if metrics else {}


class ScratchTable:
    """A materialized intermediate result that can be replaced on each iteration of a loop.

    When used as a context manager it is deleted on exit; otherwise its latest version remains readable.
    """

    rows: DataFrame
    metrics: dict[str, Any]

    def __init__(self, rows: DataFrame, codec: str | None = None, **metrics: Column):
        self._codec = codec
        self._write(rows, metrics)

    def replace(self, rows: DataFrame, **metrics: Column) -> None:
        """Write a new version, which may be derived from the current one, then delete the old files."""
        previous_folder = self._folder
        self._write(rows, metrics)
        previous_folder.remove()

    def __enter__(self) -> ScratchTable:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def _write(self, rows: DataFrame, metrics: dict[str, Column]) -> None:
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "scratch")
        self.metrics = write_parquet(
            rows, self._folder.path, metrics, None, self._codec
        )
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)


def materialize(
    rows: DataFrame, cleanup: ExitStack | None = None, codec: str | None = None
) -> DataFrame:
    """Eagerly write `rows` to shared storage and read them back. The files are kept until `cleanup` closes."""
    table = ScratchTable(rows, codec)
    return (cleanup.enter_context(table) if cleanup else table).rows
