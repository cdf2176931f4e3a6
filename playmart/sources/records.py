"""Normalize raw records from any source to a common schema: record_id, delivery_id, file_path, text.

A delivery is a set of files that is accepted or rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def from_log_lines(log_lines: DataFrame) -> DataFrame:
    return log_lines.selectExpr(
        "line_id AS record_id", "delivery_id", "file_path", "line_text AS text"
    )


def from_song_files(song_files: DataFrame) -> DataFrame:
    return song_files.selectExpr(
        "file_id AS record_id", "delivery_id", "file_path", "file_text AS text"
    )


def from_folder(
    spark: SparkSession,
    folder: str,
    whole_files: bool = False,
    delivery_pattern: str | None = None,
) -> DataFrame:
    """Recursively read all files under a folder or glob: one record per line, or per file with `whole_files`.

    The first capture group of `delivery_pattern` extracts the delivery ID from the file path, e.g. `/d(\\d+)/` for
    `2021/02/22/d000001/events.json`. The ID defaults to 0 if there is no pattern or it captures no number.
    Spark packs small files into tasks and splits large line-delimited files. Record IDs are unique within one read.
    """
    raw_df = spark.read.option("recursiveFileLookup", True).text(
        folder, wholetext=whole_files, lineSep="\n"
    )
    path = F.col("_metadata.file_path")
    return raw_df.select(
        F.monotonically_increasing_id().alias("record_id"),
        _extract_delivery_id(path, delivery_pattern).alias("delivery_id"),
        path.alias("file_path"),
        F.col("value").alias("text"),
    )


def _extract_delivery_id(path: Column, pattern: str | None) -> Column:
    default_id = F.lit(0).cast("bigint")
    return (
        F.coalesce(F.regexp_extract(path, pattern, 1).try_cast("bigint"), default_id)
        if pattern
        else default_id
    )
