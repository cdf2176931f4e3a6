"""Per-group ranking and selection. Every operation reduces its input map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank`.

    Spark also applies the limit in each map task (WindowGroupLimit), so a large group is never fully sorted.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def max_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the lexicographic maximum of the `order` columns for each key. Nulls sort lowest."""
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*order)).alias("_best"))
        .select(key, "_best.*")
    )


def min_per_key(df: DataFrame, key: str, *columns: str, **aliases: str) -> DataFrame:
    """Return one row per key with each column's minimum non-null value, so joining on the key never fans out."""
    source_cols = {column: column for column in columns} | aliases
    return df.groupBy(key).agg(
        *(F.min(source_col).alias(name) for name, source_col in source_cols.items())
    )


def most_frequent(value: Column | str, count_col: str) -> Column:
    """Aggregate pre-counted rows to the non-null value with the highest count, breaking ties by smallest value."""
    value = F.col(value) if isinstance(value, str) else value
    return F.min(
        F.when(
            value.isNotNull(),
            F.struct((-F.col(count_col)).alias("rarity"), value.alias("value")),
        )
    )["value"]
