"""Dimension merges that keep one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.nulls import all_not_null
from playmart.functions.pages import is_play
from playmart.operators.frames import union_all
from playmart.operators.ranking import max_per_key, most_frequent
from playmart.plans.star import select_artist_columns
from playmart.storage.tables import Table


def merge_users(users: Table, events: DataFrame) -> DataFrame:
    """Upsert each user with the values from their latest play."""
    return upsert_latest(
        users,
        events.filter(is_play()),
        "ts",
        ["level", "last_name", "first_name", "gender"],
    )


def merge_songs(songs: Table, catalog: DataFrame) -> DataFrame:
    """Upsert each song with its most recently staged values."""
    return upsert_latest(
        songs, catalog, "load_date", ["year", "duration", "title", "artist_id"]
    )


def upsert_latest(
    table: Table, changes: DataFrame, order_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Overwrite a dimension with one row per key: the latest change by `order_column`, or else the existing row.

    Ties are broken by the highest `value_columns`, in the order given. The selected row is kept whole, including
    nulls. Returns the new table with an `action` per row: inserted, updated or unchanged.
    """
    (key,) = table.spec.primary_key
    existing = table.read()
    distinct_changes = (
        changes.filter(F.isnotnull(key))
        .groupBy(key, *value_columns)
        .agg(F.max(order_column).alias(order_column))
    )
    candidates = union_all(
        [distinct_changes.withColumn("is_change", F.lit(True)), existing]
    )
    merged = table.replace(
        max_per_key(candidates, key, ["is_change", order_column, *value_columns])
    ).rows

    previous_values = existing.groupBy(key).agg(
        F.max(F.struct(*value_columns)).alias("before")
    )
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == F.struct(*value_columns), "unchanged")
        .otherwise("updated")
    )
    return merged.join(previous_values, key, "left").select(
        *table.spec.names, action.alias("action")
    )


def resolve_artists_by_vote(catalog: DataFrame, artists: DataFrame) -> DataFrame:
    """Pick each artist's most frequent name, location and coordinates independently across existing and staged rows."""
    variants = (
        artists.unionByName(select_artist_columns(catalog))
        .filter(F.isnotnull("artist_id"))
        .groupBy(*artists.columns)
        .count()
        .select(
            "artist_id",
            F.nullif("name", F.lit("")).alias("name"),
            F.nullif("location", F.lit("")).alias("location"),
            F.when(
                all_not_null("latitude", "longitude"), F.struct("latitude", "longitude")
            ).alias("point"),
            "count",
        )
    )
    attributes = ["name", "location", "point"]
    vote_counts = variants.groupingSets(
        [("artist_id", column) for column in attributes], "artist_id", *attributes
    ).agg(
        F.sum("count").alias("votes"),
        F.when(F.grouping("name") == 0, F.count("*")).alias("variants"),
    )
    return (
        vote_counts.groupBy("artist_id")
        .agg(
            *(most_frequent(column, "votes").alias(column) for column in attributes),
            F.sum("variants").alias("variants"),
        )
        .select("artist_id", "name", "location", "point.*", "variants")
    )
