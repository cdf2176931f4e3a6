"""Entry points for model jobs. See `playmart.plans.jobs` for `data_dir`.

`cutoff` is a UTC date: models train on the data before it, and the rest is held out for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.clock import start_of_day_millis
from playmart.models.embeddings import train_song_embeddings
from playmart.models.forecast import forecast_week
from playmart.models.lapse import predict_churn_risk
from playmart.models.recommendations import recommend
from playmart.models.segments import segment_listeners
from playmart.sources.datasets import Dataset


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 11, 30)
) -> DataFrame:
    """Recommend to each listener ten songs they have not played."""
    return recommend(
        Dataset(spark, data_dir).songplays.filter(
            F.col("start_time") < start_of_day_millis(cutoff)
        )
    )


def predict_lapse(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 2, 8)
) -> DataFrame:
    """Predict each recently active user's risk of churn, defined as no activity in the next two weeks."""
    return predict_churn_risk(
        Dataset(spark, data_dir).events, start_of_day_millis(cutoff)
    )


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 2, 15)
) -> DataFrame:
    """Forecast a week of hourly plays for every location."""
    return forecast_week(Dataset(spark, data_dir).events, start_of_day_millis(cutoff))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into six segments by time of day and share of paid plays."""
    return segment_listeners(Dataset(spark, data_dir).songplays)


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train song embeddings from the order of plays within sessions, for radio and similarity search."""
    return train_song_embeddings(Dataset(spark, data_dir).songplays)
