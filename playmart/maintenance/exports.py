"""Export the warehouse for external tools, as plain SQL tables or one denormalized table for tools without joins."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import utc_day
from playmart.operators.joins import skew_join
from playmart.operators.ranking import min_per_key
from playmart.plans.staging import LOAD_ERRORS
from playmart.schemas import (
    LOG_LINES,
    SONG_FILES,
    STAGING_TABLES,
    STAGING_EVENTS,
    STAR_TABLES,
    dated,
    define_table,
)
from playmart.storage import files
from playmart.storage.publishing import publish
from playmart.storage.warehouse import Warehouse

PLAYS_WIDE = define_table(
    "plays_wide",
    """songplay_id bigint, play_date date, start_time bigint, user_id bigint, gender string, level string,
    song_id string, title string, duration double, artist_id string, artist_name string""",
    primary_key=("songplay_id",),
    partition_by="play_date",
)

# Exclude the raw text of rejected records, which must stay private.
_PUBLIC_ERRORS = define_table(
    LOAD_ERRORS.name,
    "source string, record_id bigint, delivery_id bigint, file_path string, reason string, column_name string",
)
PUBLISHED_TABLES = (*map(dated, STAGING_TABLES), *STAR_TABLES, _PUBLIC_ERRORS)


def publish_tables(warehouse: Warehouse, database: str) -> None:
    """Export the staging, star schema and load error tables to Parquet as external tables in `database`.

    Each table is replaced independently, and tables unchanged since they were last published are skipped.
    """
    spark = warehouse.spark
    output_dir = files.qualify_path(warehouse.spark, warehouse.published)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [database, output_dir]
    )
    for spec in PUBLISHED_TABLES:
        table = (
            warehouse.ensure(LOAD_ERRORS)
            if spec == _PUBLIC_ERRORS
            else warehouse.table(spec)
        )
        df = table.read()
        if spec == _PUBLIC_ERRORS:
            is_log = F.col("table_name") == STAGING_EVENTS.name
            df = df.withColumn(
                "source", F.when(is_log, LOG_LINES.name).otherwise(SONG_FILES.name)
            )
        path = publish(
            df,
            spec,
            output_dir,
            version=hashlib.sha256(repr(table.paths).encode()).hexdigest(),
        )
        table_name = f"{database}.{spec.name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({spec.ddl}) USING parquet LOCATION ?",
            [table_name, path],
        )
        spark.catalog.refreshTable(table_name)


def denormalize_plays(
    songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Join plays to their dimensions, returning exactly one row per play even with duplicate or missing keys."""
    lookups = {
        "user_id": min_per_key(users, "user_id", "gender"),
        "artist_id": min_per_key(artists, "artist_id", artist_name="name"),
        "song_id": min_per_key(songs, "song_id", "title", "duration"),
    }
    denormalized = songplays
    for join_key, lookup in lookups.items():
        denormalized = skew_join(
            denormalized, lookup, [join_key], "left", profile=songplays
        )
    return denormalized.withColumn("play_date", utc_day("start_time")).select(
        *PLAYS_WIDE.names
    )
