"""Column profiles and late-arrival metrics for the staging tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import utc_day
from playmart.operators.frames import union_all
from playmart.operators.skew import with_group_aggregate
from playmart.schemas import STAGING_EVENTS


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null, distinct and empty string counts, and the maximum byte length, for each column.

    The table is scanned once. Values are partially aggregated before the shuffle, so low-cardinality columns
    are cheap to profile. Values also keep their native types, which avoids casting them to strings.
    """
    dtypes = sorted({"string", *(dtype for _, dtype in df.dtypes)})

    def build_value_struct(position: int, value: Column, value_type: str) -> Column:
        fields = (
            (value if dtype == value_type else F.lit(None)).cast(dtype).alias(dtype)
            for dtype in dtypes
        )
        return F.struct(F.lit(position).alias("position"), *fields)

    columns = list(enumerate(df.dtypes))
    unpivoted_df = df.select(
        F.inline(
            F.array(
                *(
                    build_value_struct(i, F.col(name), dtype)
                    for i, (name, dtype) in columns
                )
            )
        )
    )
    # Add a zero-count placeholder per column so that every column is reported even when the table is empty.
    placeholders_df = df.sparkSession.range(len(columns)).select(
        F.col("id").cast("int").alias("position")
    )
    value_counts_df = union_all(
        [
            unpivoted_df.groupBy(*unpivoted_df.columns).count(),
            placeholders_df.withColumn("count", F.lit(0)),
        ]
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_null = F.forall(
        F.array(*(value_counts_df[dtype].isNull() for dtype in dtypes)), lambda x: x
    )
    name = F.lit(df.columns)[F.col("position")]
    is_string = F.col("position").isin(
        [i for i, (_, dtype) in columns if dtype == "string"]
    )
    return (
        value_counts_df.groupBy("position")
        .agg(
            name.alias("column_name"),
            F.sum("count").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.when(is_string, count_rows_where(F.col("string") == "")).alias(
                "empty_count"
            ),
            F.max(F.octet_length("string")).alias("max_bytes"),
        )
        .drop("position")
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Report redelivered rows, new late-arriving rows, past dates affected and the median delay per load date."""
    # Put the timestamp first so that most sort comparisons are resolved on the first column.
    dedup_columns = ["ts", *(name for name in STAGING_EVENTS.names if name != "ts")]
    is_redelivered = F.col("load_date") > F.col("first_load")
    delay_days = F.datediff("load_date", utc_day("ts"))
    return (
        with_group_aggregate(events, dedup_columns, "first_load", F.min("load_date"))
        .groupBy(
            "load_date",
            F.when(~is_redelivered & (delay_days > 0), delay_days).alias("delay"),
        )
        .agg(F.count("*").alias("rows"), F.count_if(is_redelivered).alias("resent"))
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("resent").alias("resent_rows"),
            F.sum(F.when(F.isnotnull("delay"), F.col("rows")).otherwise(0)).alias(
                "late_rows"
            ),
            F.count("delay").alias("days_reopened"),
            F.percentile("delay", 0.5, F.col("rows")).alias("median_delay_days"),
        )
    )
