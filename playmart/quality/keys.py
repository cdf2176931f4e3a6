"""Checks for primary and foreign key constraints, which the warehouse does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its total and distinct row counts."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.col("row_count") > 1)
        .select(F.col(key).cast("string").alias("key_value"), "row_count", "variants")
    )


def find_rare_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Run `find_duplicate_keys` on a large, wide table, scanning only the key column if there are no duplicates."""
    has_duplicates = not df.groupBy(key).count().filter(F.col("count") > 1).isEmpty()
    return find_duplicate_keys(df if has_duplicates else df.limit(0), key)


def find_orphan_keys(
    songplays_df: DataFrame, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Return the non-null foreign key values missing from the dimension, with the play count for each."""
    return (
        songplays_df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.count("*").alias("plays"), F.min("songplay_id").alias("first_songplay_id")
        )
        .join(dimension_df.select(key).distinct(), key, "left_anti")
        .select(
            F.col(key).cast("string").alias("key_value"), "plays", "first_songplay_id"
        )
    )
