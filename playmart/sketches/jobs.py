"""Entry points for approximate query jobs. See `playmart.plans.jobs` for `data_dir` and `location`."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import SONGPLAYS
from playmart.sketches import summaries
from playmart.sketches.listeners import find_similar_listeners
from playmart.sources.datasets import Dataset
from playmart.storage.warehouse import Warehouse

SONGPLAYS_SAMPLE = replace(SONGPLAYS, name="songplays_sample")


def approx_listeners(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and use them to estimate listeners and songs per day, week and month."""
    daily_sketches = summaries.daily_audience(Dataset(spark, data_dir).songplays)
    return summaries.estimate_audience_by_period(
        Warehouse(spark, location)
        .ensure(summaries.DAILY_AUDIENCE)
        .replace(daily_sketches)
        .rows
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of played song length per location and level."""
    return summaries.estimate_length_quantiles(Dataset(spark, data_dir).events)


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter songs in the staged plays, which skew the catalog join."""
    return summaries.find_heavy_hitter_songs(Dataset(spark, data_dir).events)


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that play largely the same songs, such as fraud rings that inflate play counts."""
    return find_similar_listeners(Dataset(spark, data_dir).songplays)


def sample_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all plays for a deterministic 10% sample of users, as a smaller dataset for analysis."""
    sample = summaries.sample_by_user(Dataset(spark, data_dir).songplays)
    return Warehouse(spark, location).ensure(SONGPLAYS_SAMPLE).replace(sample).rows
