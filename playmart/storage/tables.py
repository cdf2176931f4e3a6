"""Versioned Parquet tables that follow the write-audit-publish pattern.

Spark's native append exposes files one at a time, its overwrite deletes before writing, and neither enforces NOT NULL
constraints. Each write is therefore staged and validated in a new folder. It becomes part of the table only when a
small versioned manifest references it:

    <table>/data/write=<id>/part-*.parquet
    <table>/versions/0000000007.json

Committed files are immutable, so a DataFrame remains a snapshot of the version it was read from until `reclaim`.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.nulls import all_not_null
from playmart.schemas import TableSpec
from playmart.storage import files
from playmart.storage.scratch import write_parquet

_WRITE_PREFIX = "write="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partitions = Collection[date | int | None]

# This process's completed writes and their remaining data folders, keyed by table location. Only these are reclaimed.
_MANAGED_WRITES: defaultdict[str, dict[files.ManagedFolder, set[str]]] = defaultdict(
    dict
)


class IdempotencyKey(NamedTuple):
    """Identifies a writer's step, such as a load or micro-batch, so retries can skip it once committed."""

    writer: str
    step: int


@dataclass(frozen=True)
class WriteResult:
    """A staged write and its metrics. The rows become visible to readers once committed."""

    spark: SparkSession
    spec: TableSpec
    folder: files.ManagedFolder
    count: int
    null_rows: int
    null_columns: list[str]

    @property
    def rows(self) -> DataFrame:
        """The written rows, read back from their files."""
        return read_parquet(
            self.spark,
            self.spec,
            [self.folder.path] if self.count else [],
            self.folder.path,
        )

    def discard(self) -> None:
        """Delete the files of a write that will not be committed."""
        self.folder.remove()


class MissingValueError(ValueError):
    """A write was rejected because required columns contain nulls. The table is unchanged."""

    def __init__(self, write: WriteResult):
        self.table = write.spec.name
        self.columns = write.null_columns
        super().__init__(
            f"{self.table}: {write.null_rows} of {write.count} rows have a null in {', '.join(self.columns)}"
        )


class TableNotFoundError(LookupError):
    """The table was never created, or was dropped."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this one read the table."""


class Table:
    """A table handle, pinned to the version it opened or last committed."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        audit: Callable[[WriteResult], None] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.spec = spec
        self._audit = audit
        self._data = f"{location}/data"
        self._versions = files.Journal(spark, f"{location}/versions")
        self._manifest = json.loads(self._versions.last_entry() or "null")

    @property
    def exists(self) -> bool:
        return self._manifest is not None

    @property
    def stored_spec(self) -> TableSpec:
        """The schema and constraints recorded when the table was created."""
        spec_dict = self._current["spec"]
        return TableSpec(
            **spec_dict
            | {key: tuple(spec_dict[key]) for key in ("primary_key", "required")}
        )

    @property
    def paths(self) -> list[str]:
        """The Parquet folders referenced by this version."""
        return self._absolute(self._folders())

    def create(self, start_from: Sequence[str] = ()) -> Table:
        """Create the table if it does not exist, either empty or referencing the Parquet data at `start_from`.

        That data is never copied or modified; later writes go to the table's own folder.
        """
        if not self.exists:
            folders = [files.qualify_path(self.spark, path) for path in start_from]
            try:
                self._publish(
                    {"spec": asdict(self.spec), "folders": folders, "marks": {}}
                )
            except ConcurrentWriteError:
                return self.reopen().create(start_from)
        return self

    def reopen(self) -> Table:
        """Return a new handle to the table's latest version."""
        return Table(self.spark, self.location, self.spec, self._audit)

    def drop(self) -> None:
        """Drop the table if it exists. Its files are retained until `reclaim`."""
        if self.exists:
            self._publish(None)

    def has(self, idempotency_key: IdempotencyKey | None) -> bool:
        """Return whether the key's writer has committed this step or a later one."""
        return (
            idempotency_key is not None
            and self.last_step(idempotency_key.writer) >= idempotency_key.step
        )

    def last_step(self, writer: str) -> int:
        """Return the writer's last committed step, or -1 if there is none."""
        return self._current["marks"].get(writer, -1) if self.exists else -1

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions. Other partitions are pruned before file listing."""
        return read_parquet(
            self.spark, self.spec, self._absolute(self._folders(partitions)), self._data
        )

    def read_all_files(self) -> DataFrame:
        """Read every data file in the table's folder, including unreferenced ones, to reflect its storage footprint."""
        if not files.exists(self.spark, self._data):
            return read_parquet(self.spark, self.spec, [])
        return self.spark.read.schema(self.spec.ddl).parquet(
            self._data, recursiveFileLookup=True
        )

    def append(
        self, rows: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> WriteResult:
        """Append rows, matching columns by name."""
        return self.commit(self.prepare(rows), idempotency_key)

    def replace(
        self,
        rows: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        partitions: Partitions | None = None,
    ) -> WriteResult:
        """Overwrite the whole table, or only the given partitions. `rows` may be derived from the table itself."""
        return self._commit(
            self.prepare(rows), idempotency_key, outdated=set(self._folders(partitions))
        )

    def prepare(self, rows: DataFrame) -> WriteResult:
        """Stage rows in a new folder and count nulls in required columns: the expensive first phase of an append."""
        spec = self.spec
        rows = rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in spec.columns.items()
            )
        )
        if spec.partition_by:
            # Rebalance to avoid small files and to split partitions that are too large for one task.
            rows = rows.hint("rebalance", spec.partition_by)
        if spec.sort_by:
            rows = rows.sortWithinPartitions(spec.sort_by)
        metrics = {
            "rows": F.count("*"),
            "faulty": F.count_if(~all_not_null(*spec.required)),
        }
        metrics |= {
            f"null_{column}": F.count_if(F.isnull(column)) for column in spec.required
        }
        folder = files.ManagedFolder(self.spark, self._data, _WRITE_PREFIX)
        try:
            counts = write_parquet(rows, folder.path, metrics, spec.partition_by)
        except Exception:
            folder.remove()
            raise
        null_columns = [column for column in spec.required if counts[f"null_{column}"]]
        return WriteResult(
            self.spark, spec, folder, counts["rows"], counts["faulty"], null_columns
        )

    def commit(
        self, write: WriteResult, idempotency_key: IdempotencyKey | None = None
    ) -> WriteResult:
        """Commit a staged write as an append. Raises `MissingValueError` if a required column contains nulls."""
        return self._commit(write, idempotency_key, outdated=set())

    def abandon(self, write: WriteResult) -> None:
        """Abort a staged write. Its rows can still be inspected until `reclaim`."""
        _MANAGED_WRITES[self.location][write.folder] = set()

    def reclaim(self) -> int:
        """Delete folders this process wrote that the latest version does not reference, and return their count.

        This invalidates DataFrames read from older versions. In-progress writes, other processes' writes and
        `start_from` data are retained; `unused_folders` lists the remaining unreferenced writes.
        """
        managed_writes = _MANAGED_WRITES[self.location]
        completed_writes = dict(managed_writes)
        latest_table = self.reopen()
        removed_count = 0
        referenced = set(latest_table._folders() if latest_table.exists else ())
        for folder, paths in completed_writes.items():
            if paths & referenced:
                outdated, managed_writes[folder] = (
                    paths - referenced,
                    paths & referenced,
                )
            else:
                outdated = {folder.name}
                managed_writes.pop(folder, None)
            for path in outdated:
                folder.remove(path.partition("/")[2])
            removed_count += len(outdated)
        return removed_count

    def unused_folders(self) -> list[str]:
        """List the folders of dropped, replaced or incomplete writes, for the storage owner to clean up."""
        referenced = (
            {folder.partition("/")[0] for folder in self._folders()}
            if self.exists
            else set()
        )
        write_folders = (
            name
            for name in files.list_names(self.spark, self._data)
            if name.startswith(_WRITE_PREFIX)
        )
        return [
            f"{self._data}/{name}" for name in write_folders if name not in referenced
        ]

    @property
    def _current(self) -> dict:
        if self._manifest is None:
            raise TableNotFoundError(f"there is no table at {self.location}")
        return self._manifest

    def _folders(self, partitions: Partitions | None = None) -> list[str]:
        folders = self._current["folders"]
        if partitions is None:
            return folders
        partition_names = {
            f"{self.spec.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [
            folder for folder in folders if folder.rpartition("/")[2] in partition_names
        ]

    def _absolute(self, folders: list[str]) -> list[str]:
        """Resolve manifest entries to full paths. The table's own folders are relative so a warehouse can be moved."""
        return [
            f"{self._data}/{folder}" if folder.startswith(_WRITE_PREFIX) else folder
            for folder in folders
        ]

    def _commit(
        self,
        write: WriteResult,
        idempotency_key: IdempotencyKey | None,
        outdated: set[str],
    ) -> WriteResult:
        if write.null_rows or not write.count:
            write.discard()
        if write.null_rows:
            raise MissingValueError(write)
        added_folders = [write.folder.name] if write.count else []
        if self.spec.partition_by:
            added_folders = [
                f"{write.folder.name}/{name}"
                for name in files.list_names(self.spark, write.folder.path)
            ]
        retained_folders = [
            folder for folder in self._folders() if folder not in outdated
        ]
        committed_steps = self._current["marks"] | (
            {idempotency_key.writer: idempotency_key.step} if idempotency_key else {}
        )
        try:
            if self._audit:
                self._audit(write)
            self._publish(
                self._current
                | {
                    "folders": retained_folders + added_folders,
                    "marks": committed_steps,
                }
            )
        finally:
            if write.count:
                _MANAGED_WRITES[self.location][write.folder] = set(added_folders)
        return write

    def _publish(self, manifest: dict | None) -> None:
        try:
            self._versions.add(json.dumps(manifest))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.spec.name} was changed by another writer"
            ) from exc
        self._manifest = manifest


def read_parquet(
    spark: SparkSession, spec: TableSpec, paths: Sequence[str], base: str | None = None
) -> DataFrame:
    """Read zero or more Parquet folders with an explicit schema. Partition folders must be under `base`."""
    if not paths:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in spec.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
    reader = spark.read.schema(spec.ddl)
    if spec.partition_by:
        return reader.option("basePath", base).parquet(*paths).select(*spec.names)
    return reader.parquet(*paths)
