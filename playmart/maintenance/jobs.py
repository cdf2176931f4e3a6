"""Entry points for maintenance jobs. See `playmart.plans.jobs` for `data_dir` and `location`."""

from __future__ import annotations

import zlib
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.maintenance import merges
from playmart.maintenance.compaction import deduplicate_fact, deduplicate_staging
from playmart.maintenance.erasure import erase_closed_account_rows
from playmart.maintenance.exports import (
    PLAYS_WIDE,
    PUBLISHED_TABLES,
    publish_tables,
    denormalize_plays,
)
from playmart.maintenance.gaps import fill_gaps
from playmart.maintenance.history import write_level_history
from playmart.operators.concurrency import run_concurrently
from playmart.operators.frames import union_all
from playmart.plans import refresh
from playmart.plans.etl import load_star_schema, read_staging
from playmart.plans.inventory import compute_table_metrics
from playmart.plans.staging import stage_sources
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    STAGING_EVENTS,
    STAR_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    dated,
)
from playmart.sources.datasets import Dataset
from playmart.storage.publishing import publish
from playmart.storage.tables import WriteResult, read_parquet
from playmart.storage.warehouse import Warehouse

_DATED_TABLES = (*map(dated, STAGING_TABLES), *STAR_TABLES)


def upsert_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the values from each user's latest play into the user dimension, leaving one row per user."""
    dataset = Dataset(spark, data_dir)
    return merges.merge_users(
        dataset.warehouse(location, USERS).table(USERS), dataset.events
    )


def upsert_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the catalog corrections that insert-only loads skip, leaving one row per song."""
    dataset = Dataset(spark, data_dir)
    return merges.merge_songs(
        dataset.warehouse(location, SONGS).table(SONGS), dataset.catalog
    )


def merge_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge each artist's variants into one canonical row to prevent join fan-out on plays."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse(location, ARTISTS).table(ARTISTS.plus(variants="bigint"))
    return table.replace(
        merges.resolve_artists_by_vote(dataset.catalog, table.read().drop("variants"))
    ).rows


def user_level_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write each user's subscription level history as validity intervals (SCD Type 2)."""
    return write_level_history(
        Warehouse(spark, location), Dataset(spark, data_dir).events
    )


def compact_staging_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rewrite the events staging table without duplicates."""
    return deduplicate_staging(
        Dataset(spark, data_dir).warehouse(location, STAGING_EVENTS), STAGING_EVENTS
    )


def compact_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rewrite the fact table without the duplicate plays caused by duplicate staging rows."""
    return deduplicate_fact(Dataset(spark, data_dir).warehouse(location, SONGPLAYS))


def fill_dimension_gaps(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill a staged or placeholder dimension row for each non-null orphaned fact key, and return row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(location, *STAR_TABLES)
    return union_all(
        compute_table_metrics(
            warehouse,
            result.spec,
            rows_added=F.lit(result.count).cast("bigint"),
            rows_after=F.count("*"),
        )
        for result in fill_gaps(warehouse, dataset.staged)
    )


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Erase users who closed their account, and return an audit record per user and table."""
    return erase_closed_account_rows(
        Dataset(spark, data_dir).warehouse(location, STAGING_EVENTS, SONGPLAYS, USERS)
    )


def export_plays_wide(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export every play with its user, song and artist attributes to `published/plays_wide`, partitioned by day."""
    dataset = Dataset(spark, data_dir)
    plays_wide = denormalize_plays(
        dataset.songplays, dataset.users, dataset.songs, dataset.artists
    )
    path = publish(plays_wide, PLAYS_WIDE, Warehouse(spark, location).published)
    return read_parquet(spark, PLAYS_WIDE, [path], base=path)


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_date: date = date(2021, 3, 6),
) -> DataFrame:
    """Publish the warehouse as SQL tables before and after loading the raw JSON, and profile the published tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(location, *WAREHOUSE_TABLES)
    database = f"playmart_{zlib.crc32(warehouse.location.encode()):08x}"
    publish_tables(warehouse, database)
    counts_before = {
        spec.name: spark.table(f"{database}.{spec.name}").count()
        for spec in PUBLISHED_TABLES
    }
    stage_sources(warehouse, dataset.sources, load_date=load_date)
    load_star_schema(warehouse)
    publish_tables(warehouse, database)

    def profile_table(table_name: str) -> DataFrame:
        df = spark.table(f"{database}.{table_name}")
        stack_args = ", ".join(
            f"'{column}', '{dtype}', count_if(`{column}` IS NULL)"
            for column, dtype in df.dtypes
        )
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"{counts_before[table_name]}L AS rows_before",
            "count(*) AS rows_after",
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, data_type, null_count)",
        ).select(
            "table_name",
            "column_name",
            "data_type",
            "rows_before",
            "rows_after",
            "null_count",
        )

    return union_all(map(profile_table, counts_before))


def reclaim_storage(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Exercise storage cleanup at `location` by reclaiming the files left by overwrites, aborted writes and drops.

    Populates the warehouse with physical copies of the inputs, then rebuilds the fact table and user dimension,
    aborts a rebuild of the time dimension, and drops the events staging table.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    initial_writes = run_concurrently(
        spark,
        [
            partial(warehouse.ensure(spec).replace, dataset.read(spec))
            for spec in _DATED_TABLES
        ],
    )
    staged = read_staging(warehouse)
    refresh.refresh_songplays(warehouse, staged.events, staged.catalog)
    refresh.refresh_users(warehouse, staged.events)
    time_table = warehouse.table(TIME)
    time_table.abandon(time_table.prepare(staged.offered_to(TIME)))
    warehouse.table(STAGING_EVENTS).drop()
    warehouse.reclaim()

    def summarize_storage(initial_write: WriteResult) -> DataFrame:
        table = warehouse.table(initial_write.spec)
        return table.read_all_files().agg(
            F.lit(initial_write.spec.name).alias("table_name"),
            F.lit(table.exists).alias("present"),
            F.lit(initial_write.count).cast("bigint").alias("rows_before"),
            F.lit(table.read().count() if table.exists else 0)
            .cast("bigint")
            .alias("rows_visible"),
            F.count("*").alias("rows_in_files"),
        )

    return union_all(map(summarize_storage, initial_writes))
