"""Churn prediction for recently active users, using logistic regression on their recent activity."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import pages
from playmart.functions.clock import DAY, floor_div
from playmart.functions.pages import is_paid
from playmart.storage.scratch import ScratchTable

HISTORY_DAYS = 28
HORIZON_DAYS = 14


def predict_churn_risk(events: DataFrame, cutoff: int) -> DataFrame:
    """For each user active in the 28 days before `cutoff`, predict the `risk` of no events in the 14 days after it.

    The training set uses a cutoff 14 days earlier, so all of its labels are known by `cutoff`.
    `lapsed` is the observed outcome. It is for evaluation only and does not affect the prediction.
    """
    scoring_df = _build_activity_features(events, cutoff)
    labeled_df = _build_activity_features(
        events, cutoff - HORIZON_DAYS * DAY
    ).withColumn("label", F.col("lapsed").cast("double"))
    with ScratchTable(
        labeled_df, users=F.count("*"), lapses=F.count_if("lapsed")
    ) as examples:
        num_users = examples.metrics["users"]
        num_churned = examples.metrics["lapses"]
        if not 0 < num_churned < num_users:
            # Training needs both classes, so fall back to a Laplace-smoothed base rate.
            return scoring_df.select(
                "user_id",
                F.lit((num_churned + 1) / (num_users + 2)).alias("risk"),
                "lapsed",
            )
        training_df = examples.rows.withColumn(
            "features", array_to_vector(F.col("features"))
        )
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_df)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        F.col("features")[i] * weight for i, weight in enumerate(weights)
    )
    return scoring_df.select(
        "user_id", (1 / (1 + F.exp(-log_odds))).alias("risk"), "lapsed"
    )


def _build_activity_features(events: DataFrame, cutoff: int) -> DataFrame:
    """Build `features` for each user active before the cutoff, labeled with whether they `lapsed` after it."""
    in_window = F.col("ts").between(
        cutoff - HISTORY_DAYS * DAY, cutoff + HORIZON_DAYS * DAY - 1
    )
    daily_activity = (
        events.filter(F.isnotnull("user_id") & in_window)
        .groupBy("user_id", floor_div(F.col("ts") - cutoff, DAY).alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_paid()).alias("paid"),
            F.count_if(F.col("page") == pages.CLOSE_ACCOUNT).alias("closings"),
            F.count_if(F.col("page").isin(*pages.DISSATISFACTION_PAGES)).alias(
                "annoyances"
            ),
        )
    )
    day = F.col("day")
    history_totals = {
        column: F.sum(F.when(day < 0, F.col(column)))
        for column in daily_activity.columns[2:]
    }
    features = F.array(
        F.log(-F.max(F.when(day < 0, day))),
        F.log1p(F.count_if(day.between(-7, -1))),
        F.log1p(F.count_if(day.between(-14, -1))),
        F.log1p(F.count_if(day < 0)),
        F.log1p(history_totals["events"]),
        history_totals["paid"] / history_totals["events"],
        history_totals["annoyances"] / history_totals["events"],
        F.sign(history_totals["closings"]),
    )
    return (
        daily_activity.groupBy("user_id")
        .agg(
            features.alias("features"),
            (F.max(day) < 0).alias("lapsed"),
            (F.min(day) < 0).alias("was_active"),
        )
        .filter("was_active")
        .select("user_id", "features", "lapsed")
    )
