"""One-week forecast of hourly plays per location, modeled as recent volume times weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import DAY, HOUR, WEEK, floor_div
from playmart.functions.nulls import all_not_null
from playmart.functions.pages import is_play
from playmart.storage.scratch import materialize

_HOURS_PER_WEEK = WEEK // HOUR

# Volume drifts, so recent days matter most. Seasonality is stable and needs a longer history to estimate.
_VOLUME_HALF_LIFE_WEEKS = 1
_SEASONALITY_HALF_LIFE_WEEKS = 8

# Weight, in plays, of the prior that shrinks each location's seasonality toward the global seasonality.
_SEASONALITY_PRIOR_PLAYS = 20_000


def forecast_week(events: DataFrame, start: int) -> DataFrame:
    """Return a `forecast` for each of the 168 hours from `start`, for every location seen before it.

    `actual` is the observed play count. It is for evaluation only and does not affect the forecast.
    """
    hour, plays = F.col("hour"), F.col("plays")
    hourly_plays = materialize(
        events.filter(
            is_play() & all_not_null("location") & (F.col("ts") < start + WEEK)
        )
        .groupBy("location", floor_div(F.col("ts") - start, HOUR).alias("hour"))
        .agg(F.count("*").alias("plays"))
    )
    age_weeks = -1 - floor_div(hour, _HOURS_PER_WEEK)
    history = hourly_plays.filter(hour < 0).select(
        "location",
        floor_div(hour, DAY // HOUR).alias("day"),
        F.pmod(hour, F.lit(_HOURS_PER_WEEK)).alias("hour"),
        F.pow(0.5, age_weeks / _VOLUME_HALF_LIFE_WEEKS).alias("recency"),
        (plays * F.pow(0.5, age_weeks / _SEASONALITY_HALF_LIFE_WEEKS)).alias(
            "evidence"
        ),
        plays,
    )

    observed_weeks = (
        history.select("day", "recency").distinct().agg(F.sum("recency") / 7).scalar()
    )
    location_totals = history.groupBy("location").agg(
        F.sum(plays * F.col("recency")).alias("recent_plays"),
        F.sum("evidence").alias("all_evidence"),
    )
    local_seasonality = history.groupBy("location", "hour").agg(
        F.sum("evidence").alias("evidence")
    )
    # One row per hour of the week, so it is safe to broadcast.
    global_seasonality = (
        history.groupBy("hour")
        .agg(F.sum("evidence").alias("evidence"))
        .select(
            "hour",
            F.try_divide("evidence", history.agg(F.sum("evidence")).scalar()).alias(
                "shared"
            ),
        )
    )
    smoothed_plays = F.col("evidence") + _SEASONALITY_PRIOR_PLAYS * F.col("shared")
    hourly_share = smoothed_plays / (F.col("all_evidence") + _SEASONALITY_PRIOR_PLAYS)
    return (
        location_totals.withColumn(
            "hour",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(_HOURS_PER_WEEK - 1))),
        )
        .join(F.broadcast(global_seasonality), "hour", "left")
        .join(local_seasonality, ["location", "hour"], "left")
        .join(hourly_plays.filter(hour >= 0), ["location", "hour"], "left")
        .fillna(0, ["shared", "evidence", "plays"])
        .select(
            "location",
            (start + hour * HOUR).alias("hour_start"),
            F.coalesce(
                F.try_divide("recent_plays", observed_weeks) * hourly_share, F.lit(0.0)
            ).alias("forecast"),
            plays.alias("actual"),
        )
    )
