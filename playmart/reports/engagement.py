"""User engagement, retention and conversion reports.

Plays are deduplicated to one row per user and day (or week) before any window function, so even the most
active user's window partition has at most one row per calendar day.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import pages
from playmart.functions.clock import DAY, utc_day, utc_week
from playmart.functions.nulls import all_not_null
from playmart.functions.pages import is_paid, is_play
from playmart.operators.frames import union_all
from playmart.operators.joins import salted_join
from playmart.operators.skew import hot_keys
from playmart.storage.scratch import materialize


def rolling_active_users(songplays: DataFrame) -> DataFrame:
    """Compute exact 1, 7 and 28-day active user counts.

    Each active day covers the dates until the user's next one, up to 28 days, so a user is counted at most once
    per date. Intervals with the same start and length are aggregated before being exploded into dates.
    """
    user_days = (
        songplays.filter(F.isnotnull("start_time"))
        .select("user_id", utc_day("start_time").alias("day"))
        .distinct()
    )
    days_until_next = F.datediff(
        F.lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    return (
        user_days.withColumn("reach", F.least(days_until_next, F.lit(28)))
        .groupBy("day", "reach")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .groupBy(F.date_add("day", "age").alias("play_date"))
        .agg(
            *(
                F.sum(F.when(F.col("age") < days, F.col("count"))).alias(
                    f"users_{days}d"
                )
                for days in (1, 7, 28)
            )
        )
        .filter(F.isnotnull("users_1d"))
        .withColumn("stickiness", F.col("users_1d") / F.col("users_28d"))
    )


def weekly_retention(songplays: DataFrame) -> DataFrame:
    """Compute weekly cohort retention. A user's cohort is the week of their first play."""
    timestamped_plays = songplays.filter(F.isnotnull("start_time"))
    user_weeks = timestamped_plays.select(
        "user_id", utc_week("start_time").alias("week")
    ).distinct()
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def listening_streaks(events: DataFrame) -> DataFrame:
    """Summarize each user's streaks of consecutive listening days.

    Uses the gaps-and-islands technique: the date minus its row number is constant within a streak.
    """
    plays = events.filter(is_play() & all_not_null("user_id", "ts"))
    user_days = plays.select("user_id", utc_day("ts").alias("day")).distinct()
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    return (
        user_days.withColumn("run", streak_key)
        .groupBy("user_id", "run")
        .agg(F.count("*").alias("days"), F.min("day").alias("start"))
        .groupBy("user_id")
        .agg(
            F.sum("days").alias("active_days"),
            F.count("*").alias("streaks"),
            F.max("days").alias("longest_days"),
            F.min_by("start", F.struct(-F.col("days"), "start")).alias("longest_start"),
        )
    )


def upgrade_funnel(events: DataFrame, within_days: int = 30) -> DataFrame:
    """Count users who reach each step of the free-to-paid funnel in order, by the week of their first step."""
    steps = {
        "free_listeners": is_play() & (F.col("level") == pages.FREE),
        "saw_offer": F.col("page") == pages.UPGRADE_OFFER,
        "upgraded": F.col("page") == pages.UPGRADE_DONE,
        "played_paid": is_play() & is_paid(),
    }
    first_step, *later_steps = steps
    step_name = F.coalesce(
        *(F.when(condition, step) for step, condition in steps.items())
    ).alias("step")
    # Materialize a narrow projection for each step to filter, so the events are scanned only once.
    funnel_events = materialize(
        events.filter(reduce(or_, steps.values()))
        .select("user_id", "ts", step_name)
        .dropna()
    )
    hot_users = hot_keys(funnel_events, ["user_id"])
    funnel_starts = (
        funnel_events.filter(F.col("step") == first_step)
        .groupBy("user_id")
        .agg(F.min("ts").alias("started"))
    )
    step_users = materialize(funnel_starts).withColumn("reached", F.col("started"))
    users_by_step = {first_step: step_users}
    for step in later_steps:
        step_users = users_by_step[step] = (
            salted_join(
                funnel_events.filter(F.col("step") == step),
                step_users,
                ["user_id"],
                "inner",
                hot_users,
            )
            .filter(
                (F.col("ts") > F.col("reached"))
                & (F.col("ts") - F.col("started") <= within_days * DAY)
            )
            .groupBy("user_id", "started")
            .agg(F.min("ts").alias("reached"))
        )
    return (
        union_all(
            users.withColumnRenamed("reached", step)
            for step, users in users_by_step.items()
        )
        .groupBy(utc_week("started").alias("week_start"))
        .agg(*(F.count(step).alias(step) for step in users_by_step))
    )
