from __future__ import annotations

import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playmart.operators.skew import SAMPLE_FRACTION_SETTING
from playmart.storage.scratch import write_parquet
from playmart.storage.warehouse import Warehouse
from tests import samples
from tests.support import settings, collect_shuffle_metrics


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session that retries failed tasks once and uses a time zone far from UTC to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The remaining settings only reduce the overhead of running many small jobs.
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    """Path to a dataset with realistic content."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Path to a dataset large enough to evaluate models and estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with nulls, ties, duplicates, hot keys and boundary values."""
    return samples.write_dataset(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return samples.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=["tables", "awkward_tables", "empty_tables"],
    ids=["realistic", "awkward", "empty"],
)
def any_tables(request) -> str:
    """Parametrize over the realistic, edge-case and empty datasets. The edge-case dataset runs with `at_scale`."""
    if request.param == "awkward_tables":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


@pytest.fixture
def at_scale(spark):
    """Force large-input code paths by disabling broadcast joins and sampling every row for hot key detection."""
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", SAMPLE_FRACTION_SETTING: "1"},
    ):
        yield


@pytest.fixture
def shuffled(at_scale, monkeypatch) -> dict[str, list[int]]:
    """Shuffle row counts for every table write, keyed by shuffled column. The `*` key lists all shuffles."""
    counts = defaultdict(list)

    def write_with_metrics(rows, *args):
        for columns, count in collect_shuffle_metrics(rows):
            for column in ["*", *columns]:
                counts[column].append(count)
        return write_parquet(rows, *args)

    for module in ("scratch", "tables"):
        monkeypatch.setattr(
            f"playmart.storage.{module}.write_parquet", write_with_metrics
        )
    return counts


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
