"""Service load and health reports, built on the staged events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import DAY, HOUR, SECOND, floor_to, utc_day
from playmart.functions.pages import is_play


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent plays and the time it is first reached.

    Concurrency is a running sum of start (+1) and end (-1) deltas. To avoid a single-partition window, plays are
    split at hour boundaries so that each hour can be summed independently. Deltas are pre-aggregated per
    millisecond, which caps a window partition at 3.6 million rows regardless of traffic.
    """
    start, hour = F.col("ts"), F.col("hour")
    end = start + F.floor("length") * SECOND
    plays = (
        events.filter(
            is_play() & start.isNotNull() & F.col("length").between(1, DAY // SECOND)
        )
        .select("user_id", "session_id", "ts", "length")
        .distinct()
        .withColumn(
            "hour", F.explode(F.sequence(floor_to(start, HOUR), end - 1, F.lit(HOUR)))
        )
    )

    def build_delta(timestamp: Column, delta: int, is_start: Column) -> Column:
        return F.struct(
            timestamp.alias("ts"),
            F.lit(delta).alias("step"),
            is_start.alias("is_start"),
        )

    deltas = F.array(
        build_delta(F.greatest(start, hour), 1, start >= hour),
        build_delta(end, -1, F.lit(False)),
    )
    return (
        plays.select("hour", F.inline(deltas))
        .filter(F.col("ts") < hour + HOUR)
        .groupBy("hour", "ts")
        .agg(F.sum("step").alias("step"), F.count_if("is_start").alias("starts"))
        .withColumn(
            "running", F.sum("step").over(Window.partitionBy("hour").orderBy("ts"))
        )
        .filter(F.col("starts") > 0)
        .groupBy(utc_day("ts").alias("play_date"))
        .agg(
            F.sum("starts").alias("plays"),
            F.max("running").alias("peak"),
            F.min_by("ts", F.struct(-F.col("running"), "ts")).alias("peak_ts"),
        )
    )


def daily_error_rates(events: DataFrame) -> DataFrame:
    """Compute the 4xx and 5xx response rate per user agent and day, and the rate over the previous seven days."""
    prior_week_window = (
        Window.partitionBy("user_agent")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-7, -1)
    )
    return (
        events.filter(F.isnotnull("ts"))
        .groupBy(utc_day("ts").alias("event_date"), "user_agent")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.substring("status", 1, 1).isin("4", "5")).alias("errors"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
        .withColumn(
            "prior_rate",
            F.sum("errors").over(prior_week_window)
            / F.sum("requests").over(prior_week_window),
        )
    )
