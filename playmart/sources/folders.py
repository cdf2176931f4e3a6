"""Readers for the app's log and song sources: nested folders of JSON files on any Spark-readable storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from playmart.sources.parsing import SONG_FORMAT, Source, log_format
from playmart.sources.records import from_folder


def read_log_folder(
    spark: SparkSession,
    folder: str,
    json_paths: Sequence[str],
    delivery_pattern: str | None = None,
) -> Source:
    """Read activity logs with one event per line. `json_paths` holds one path per column of the events table."""
    return Source(
        from_folder(spark, folder, delivery_pattern=delivery_pattern),
        log_format(json_paths),
    )


def read_song_folder(
    spark: SparkSession,
    folder: str,
    delivery_pattern: str | None = None,
    line_delimited: bool = False,
) -> Source:
    """Read song metadata with one song per file, or one per line if `line_delimited` is set."""
    return Source(
        from_folder(spark, folder, not line_delimited, delivery_pattern), SONG_FORMAT
    )
