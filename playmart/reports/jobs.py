"""Entry points for report jobs. See `playmart.plans.jobs` for `data_dir` and `location`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.reports import audience, charts, engagement, operations, sessions
from playmart.sources.datasets import Dataset
from playmart.storage.warehouse import Warehouse


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday and hour."""
    dataset = Dataset(spark, data_dir)
    return audience.aggregate_by_weekday_hour(dataset.songplays, dataset.time)


def plays_by_level_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by subscription level and gender."""
    dataset = Dataset(spark, data_dir)
    return audience.aggregate_by_level_gender(dataset.songplays, dataset.users)


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by listener location, with each location's most played artist."""
    dataset = Dataset(spark, data_dir)
    return audience.aggregate_by_location(dataset.songplays, dataset.artists)


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's play count, distinct songs, active period and favorite song."""
    dataset = Dataset(spark, data_dir)
    return audience.summarize_users(dataset.songplays, dataset.songs)


def plays_cube(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write plays and listeners by month, level and release decade, with every subtotal."""
    dataset = Dataset(spark, data_dir)
    cube = audience.plays_cube(dataset.songplays, dataset.songs)
    return Warehouse(spark, location).ensure(audience.PLAYS_CUBE).replace(cube).rows


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most played songs, with title and artist."""
    dataset = Dataset(spark, data_dir)
    return charts.top_songs(dataset.songplays, dataset.songs, dataset.artists)


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 artists by listeners, with their previous week's rank."""
    return charts.weekly_artist_chart(Dataset(spark, data_dir).songplays)


def artist_catalog_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's catalog coverage and their top song's share of plays."""
    dataset = Dataset(spark, data_dir)
    return charts.catalog_reach(dataset.songs, dataset.songplays)


def plays_by_artist_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a five-degree grid."""
    dataset = Dataset(spark, data_dir)
    return charts.aggregate_by_artist_area(dataset.songplays, dataset.artists)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users."""
    return engagement.rolling_active_users(Dataset(spark, data_dir).songplays)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listener retention for each weekly cohort."""
    return engagement.weekly_retention(Dataset(spark, data_dir).songplays)


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's longest streak of consecutive listening days."""
    return engagement.listening_streaks(Dataset(spark, data_dir).events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free listeners who see the offer, upgrade and play as paid users within 30 days."""
    return engagement.upgrade_funnel(Dataset(spark, data_dir).events)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, event counts, entry page and exit page."""
    return sessions.session_summaries(Dataset(spark, data_dir).events)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and session exits."""
    return sessions.page_transitions(Dataset(spark, data_dir).events)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped before its halfway point."""
    return sessions.skip_rates(Dataset(spark, data_dir).events)


def frequent_song_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-song sequences played by multiple listeners, for use as playlist seeds."""
    return sessions.find_frequent_sequences(Dataset(spark, data_dir).songplays)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent plays, for capacity planning."""
    return operations.peak_concurrency(Dataset(spark, data_dir).events)


def daily_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user agent's daily error rate and its rate over the previous seven days."""
    return operations.daily_error_rates(Dataset(spark, data_dir).events)
