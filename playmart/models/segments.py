"""Listener segmentation by time of day and share of paid plays."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import utc_hour
from playmart.functions.pages import is_paid
from playmart.operators.clustering import with_clusters
from playmart.storage.scratch import materialize

# Inclusive UTC hour range of each daypart.
_DAYPARTS = {
    "night": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 17),
    "evening": (18, 23),
}


def compute_listening_features(songplays: DataFrame) -> DataFrame:
    """Compute each user's share of plays in each daypart and on the paid level."""
    conditions = {
        daypart: utc_hour("start_time").between(*hours)
        for daypart, hours in _DAYPARTS.items()
    }
    conditions["paid_share"] = is_paid()
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    )
    return songplays.filter(F.isnotnull("start_time")).groupBy("user_id").agg(*shares)


def segment_listeners(
    songplays: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each user's listening features and k-means `segment`. All features are shares, so none needs scaling."""
    features = materialize(compute_listening_features(songplays))
    assembled = VectorAssembler(
        inputCols=features.columns[1:], outputCol="features"
    ).transform(features)
    return with_clusters(
        assembled, "segment", num_segments, maxIter=100, tol=2e-3, seed=seed
    )
