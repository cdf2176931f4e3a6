"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_except(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the same rows as `subtract`, using one shuffle instead of one to compare and another to deduplicate."""
    tagged = df.withColumn("_other", F.lit(False)).unionByName(
        other_df.withColumn("_other", F.lit(True))
    )
    return (
        tagged.groupBy(*df.columns)
        .agg(F.bool_or("_other").alias("_other"))
        .filter("NOT _other")
        .drop("_other")
    )


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source DataFrame after a union."""
    return df.select(*(F.lit(label).alias(name) for name, label in labels.items()), "*")


def symmetrize_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Emit each row both unchanged and with columns `first` and `second` swapped, without computing `pairs` twice."""
    swapped = F.struct(F.col(second).alias(first), F.col(first).alias(second))
    other_columns = [
        column for column in pairs.columns if column not in (first, second)
    ]
    return pairs.select(
        *other_columns, F.inline(F.array(F.struct(first, second), swapped))
    )


def compute_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. Wrapping the
    expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
