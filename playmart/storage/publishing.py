"""Publish tables as plain Parquet folders at stable paths, for consumers that do not use this library.

Each snapshot is written under `_editions` and then swapped in with two renames. Readers see the old snapshot,
the new one, or briefly neither, but never a partial snapshot or a mix of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import TableSpec
from playmart.storage import files
from playmart.storage.scratch import COMPACT_CODEC

_VERSION_MARKER = "_edition"

# Snapshots written by this process, keyed by folder name. No others are ever deleted.
_MANAGED_VERSIONS: dict[str, files.ManagedFolder] = {}


def publish(df: DataFrame, spec: TableSpec, folder: str, version: str = "") -> str:
    """Overwrite `<folder>/<table>` with `df` and return that path.

    The write is skipped if the current snapshot has the same non-empty `version`. Raises `FileExistsError` if the
    target exists but was not published by this library.
    """
    spark = df.sparkSession
    target = f"{folder}/{spec.name}"
    previous_name = None
    if files.exists(spark, target):
        if not files.exists(spark, f"{target}/{_VERSION_MARKER}"):
            raise FileExistsError(f"{target} is not a published table")
        previous_name, _, previous_version = files.read_text(
            spark, f"{target}/{_VERSION_MARKER}"
        ).partition("\n")
        if version and version == previous_version:
            return target

    snapshot = files.ManagedFolder(spark, f"{folder}/_editions", f"{spec.name}-")
    df = df.select(*spec.names)
    try:
        output_df = df.hint("rebalance", spec.partition_by) if spec.partition_by else df
        output_df.write.parquet(
            snapshot.path, partitionBy=spec.partition_by, compression=COMPACT_CODEC
        )
        files.write_text(
            spark, f"{snapshot.path}/{_VERSION_MARKER}", f"{snapshot.name}\n{version}"
        )
    except Exception:
        snapshot.remove()
        raise
    if previous_name:
        files.move(spark, target, f"{folder}/_editions/{previous_name}")
    snapshot.publish_as(target)
    _MANAGED_VERSIONS[snapshot.name] = snapshot
    if previous_name in _MANAGED_VERSIONS:
        _MANAGED_VERSIONS.pop(previous_name).remove()
    return target


def list_unpublished_folders(spark: SparkSession, folder: str) -> list[str]:
    """List superseded snapshots from earlier runs and snapshots that are still being written."""
    return [
        f"{folder}/_editions/{name}"
        for name in files.list_names(spark, f"{folder}/_editions")
    ]
