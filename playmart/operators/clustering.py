"""K-means clustering that handles inputs with fewer than two distinct points."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_clusters(
    df: DataFrame, column: str, num_clusters: int, **options
) -> DataFrame:
    """Replace the `features` vector column with a cluster ID in `column`. `options` are passed to `KMeans`."""
    # Spark's k-means fails with fewer than two distinct points.
    if len(df.select("features").distinct().take(2)) < 2:
        return df.withColumn(column, F.lit(0)).drop("features")
    model = KMeans(k=num_clusters, predictionCol=column, **options).fit(df)
    return model.transform(df).drop("features")
