"""Entity resolution: find artist ids that may refer to the same artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normalize_text
from playmart.operators.graph import connected_components
from playmart.operators.joins import skew_join
from playmart.plans.star import select_artist_columns


def group_artists_by_name(catalog: DataFrame, artists: DataFrame) -> DataFrame:
    """Group artist ids into connected components by shared name, ignoring case and surrounding spaces.

    Each id is linked only to the minimum id for a name, so a common name like "Various Artists" produces a
    linear rather than quadratic number of edges.
    """
    combined = artists.unionByName(select_artist_columns(catalog)).filter(
        F.isnotnull("artist_id")
    )
    names = combined.select(
        F.col("artist_id").alias("src"), normalize_text("name").alias("name")
    ).filter(F.col("name") != "")
    edges = skew_join(
        names, names.groupBy("name").agg(F.min("src").alias("dst")), ["name"]
    )
    components = connected_components(
        combined.select(F.col("artist_id").alias("id")).distinct(), edges
    )
    groups = components.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(components, groups, ["component"]).select(
        F.col("id").alias("artist_id"), "group_id", "group_size"
    )
