"""Entry points for the data quality jobs. See `playmart.plans.jobs` for `data_dir` and `location`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import with_labels, union_all
from playmart.operators.guards import with_not_in
from playmart.plans.staging import bad_records
from playmart.quality import keys, matching, profiles, raw
from playmart.schemas import (
    DIMENSION_TABLES,
    LOG_LINES,
    SONG_FILES,
    SONGPLAYS,
    STAGING_TABLES,
    STAGING_SONGS,
    define_table,
)
from playmart.sources.datasets import Dataset
from playmart.sources.parsing import Source, parse_records
from playmart.storage.warehouse import Warehouse

QUARANTINE = define_table(
    "quarantine",
    """source string, record_id bigint, delivery_id bigint, file_path string, reason string,
    column_name string, text string""",
    primary_key=("source", "record_id"),
)


def load_error_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Dry-run both staging loads and quarantine each invalid record with its rejection reason."""
    errors_df = union_all(
        with_labels(bad_records(parse_records(*source)), source=name)
        for name, source in _get_raw_sources(Dataset(spark, data_dir)).items()
    )
    return (
        Warehouse(spark, location)
        .ensure(QUARANTINE)
        .replace(errors_df)
        .rows.drop("text")
    )


def truncated_song_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the song string values that the load truncates to the column width."""
    raw_df = Dataset(spark, data_dir).raw_songs.records
    return raw.find_truncated_values(raw_df, STAGING_SONGS).withColumnRenamed(
        "record_id", "file_id"
    )


def raw_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing each raw JSON field, its frequency, and whether a load reads it."""
    return raw.profile_json_fields(_get_raw_sources(Dataset(spark, data_dir)))


def song_ids_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate NOT IN for each staged song id against songs and against songplays, where `song_id` is nullable."""
    data = Dataset(spark, data_dir)
    staged_df = data.catalog.groupBy("song_id").agg(F.count("*").alias("staged_rows"))
    flagged_df = with_not_in(staged_df, "song_id", data.songs, "not_in_songs")
    return with_not_in(flagged_df, "song_id", data.songplays, "not_in_plays")


def duplicate_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate primary keys in the star schema tables."""
    data = Dataset(spark, data_dir)
    results = [
        (
            SONGPLAYS,
            keys.find_rare_duplicate_keys(data.songplays, *SONGPLAYS.primary_key),
        )
    ]
    results += [
        (spec, keys.find_duplicate_keys(data.read(spec), *spec.primary_key))
        for spec in DIMENSION_TABLES
    ]
    return union_all(
        with_labels(duplicates_df, table_name=data.input_name(spec))
        for spec, duplicates_df in results
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact table's foreign keys with no dimension row, e.g. from a run that failed after the fact insert."""
    data = Dataset(spark, data_dir)
    return union_all(
        with_labels(
            keys.find_orphan_keys(data.songplays, data.read(spec), *spec.primary_key),
            dimension=data.input_name(spec),
        )
        for spec in DIMENSION_TABLES
    )


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column: nulls, distinct values, empty strings and maximum byte length."""
    data = Dataset(spark, data_dir)
    return union_all(
        with_labels(profiles.profile_columns(data.read(spec)), table_name=spec.name)
        for spec in STAGING_TABLES
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay of late-arriving events, and how many past dates each load affects."""
    return profiles.late_arrivals(Dataset(spark, data_dir).events)


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plays that the catalog join excludes from the fact table, with the mismatch reason."""
    data = Dataset(spark, data_dir)
    return matching.find_unmatched_plays(data.events, data.catalog)


def recover_unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy matches for plays that differ from the catalog by case, whitespace, a typo or a rounded length."""
    data = Dataset(spark, data_dir)
    return matching.fuzzy_match_songs(data.events, data.catalog)


def ambiguous_song_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate catalog keys that cause join fan-out, and how many extra fact rows each produces."""
    data = Dataset(spark, data_dir)
    return matching.find_ambiguous_keys(data.events, data.catalog)


def reconcile_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's staged plays as unmatched, already stored, or pending insert."""
    data = Dataset(spark, data_dir)
    return matching.reconcile_plays_by_day(data.events, data.catalog, data.songplays)


def _get_raw_sources(data: Dataset) -> dict[str, Source]:
    return {LOG_LINES.name: data.raw_logs, SONG_FILES.name: data.raw_songs}
