"""Manage a warehouse: a collection of tables under one root folder."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from playmart.schemas import (
    STAGING_TABLES,
    PENDING_PLAYS,
    WAREHOUSE_TABLES,
    TableSpec,
    dated,
)
from playmart.storage import files
from playmart.storage.publishing import list_unpublished_folders
from playmart.storage.scratch import create_scratch_folder
from playmart.storage.tables import (
    IdempotencyKey,
    TableNotFoundError,
    Table,
    WriteResult,
)


class Warehouse:
    """The tables under `location`, which defaults to a new folder in shared scratch storage.

    `audit` is a hook for custom data quality checks, called after each write is staged and before it is committed.
    If it raises, the table is unchanged and the staged files are retained for inspection.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        audit: Callable[[WriteResult], None] | None = None,
    ):
        self.spark = spark
        self.location = (
            location.rstrip("/")
            if location
            else create_scratch_folder(spark, "warehouse").path
        )
        self._audit = audit

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest version."""
        return Table(self.spark, f"{self.location}/{spec.name}", spec, self._audit)

    def ensure(self, spec: TableSpec) -> Table:
        """Open a table, creating an empty one if it does not exist."""
        return self.table(spec).create()

    def reset(self) -> None:
        """Drop and recreate the seven staging and star schema tables, and drop the pending plays table.

        The dropped tables' files are reclaimed. Other tables are unaffected.
        """
        for table in map(self.table, (*WAREHOUSE_TABLES, PENDING_PLAYS)):
            if table.exists:
                table.drop()
                table.reclaim()
        for spec in WAREHOUSE_TABLES:
            self.ensure(spec)

    def open_run(self, resume: bool = False) -> IdempotencyKey:
        """Register a new load and return its idempotency key. With `resume`, reuse the latest load if there is one."""
        runs = files.Journal(self.spark, f"{self.location}/_runs")
        if not (resume and runs.length):
            runs.add(json.dumps({"started": datetime.now(UTC).isoformat()}))
        return IdempotencyKey("load", runs.length)

    def reclaim(self) -> int:
        """Delete the folders this process wrote for dropped tables, replaced versions and aborted writes."""
        return sum(table.reclaim() for table in self._all_tables())

    def unused_folders(self) -> list[str]:
        """List the folders that no current table version references, including those of in-progress writes."""
        unreferenced = [
            folder for table in self._all_tables() for folder in table.unused_folders()
        ]
        return unreferenced + list_unpublished_folders(self.spark, self.published)

    @property
    def published(self) -> str:
        """The folder of plain Parquet tables published for external tools."""
        return f"{self.location}/published"

    def register_views(self) -> None:
        """Register each table's current version as a temporary view. Staging views include `load_date`."""
        specs = [table.stored_spec for table in self._all_tables() if table.exists]
        if not specs:
            raise TableNotFoundError(f"there are no tables at {self.location}")
        for spec in specs:
            self.table(
                dated(spec) if spec in STAGING_TABLES else spec
            ).read().createOrReplaceTempView(spec.name)

    def _all_tables(self) -> list[Table]:
        return [
            self.table(TableSpec(name, {}))
            for name in files.list_names(self.spark, self.location)
        ]
