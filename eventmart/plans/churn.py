"""Risk that an active listener stops listening in the next two weeks.

A listener is active at a cutoff date when they have any silver row in the 28
days ending at it; they churn when they have none in the ``horizon_days``
after it. Features come only from activity up to the cutoff: days since the
last active day, active days in the last 7 and 28 days, event volume, and
play and completion mix.

The model (Spark ML logistic regression) is trained at ``anchor - 2 *
horizon`` and checked on held-out labels at ``anchor - horizon``; it then
scores every listener active at the anchor, whose future is not known yet.
Features are per-user aggregates of one row per active user-day.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.components import stored
from eventmart.session import new_run_dir

log = logging.getLogger("eventmart.churn")

FEATURES = (
    "days_since_last",
    "active_days_7",
    "active_days_28",
    "log_events_28",
    "play_share",
    "completion_share",
)


def _user_days(silver: DataFrame) -> DataFrame:
    return silver.groupBy("user_id", "event_date").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "play").alias("plays"),
        F.count_if(F.col("event_type") == "complete").alias("completes"),
    )


def churn_examples(user_days: DataFrame, cutoff: Column, horizon_days: int) -> DataFrame:
    """Listeners active in the 28 days to ``cutoff``, with features and label."""
    d = F.col("event_date")
    past = (d <= cutoff) & (d > F.date_sub(cutoff, 28))
    future = (d > cutoff) & (d <= F.date_add(cutoff, horizon_days))
    per_user = user_days.groupBy("user_id").agg(
        F.max(F.when(past, d)).alias("last_active"),
        F.count_if(past & (d > F.date_sub(cutoff, 7))).alias("active_days_7"),
        F.count_if(past).alias("active_days_28"),
        F.sum(F.when(past, F.col("events"))).alias("events_28"),
        F.sum(F.when(past, F.col("plays"))).alias("plays_28"),
        F.sum(F.when(past, F.col("completes"))).alias("completes_28"),
        F.count_if(future).alias("future_days"),
    )
    return per_user.where(F.col("last_active").isNotNull()).select(
        "user_id",
        F.date_diff(cutoff, "last_active").cast("double").alias("days_since_last"),
        F.col("active_days_7").cast("double"),
        F.col("active_days_28").cast("double"),
        F.log1p("events_28").alias("log_events_28"),
        (F.col("plays_28") / F.col("events_28")).alias("play_share"),
        (F.col("completes_28") / F.col("events_28")).alias("completion_share"),
        (F.col("future_days") == 0).cast("int").alias("label"),
    )


@dataclass(frozen=True)
class ChurnResult:
    scored: DataFrame
    holdout_auc: float


def listener_churn_risk(silver: DataFrame, horizon_days: int = 14, reg: float = 0.01) -> ChurnResult:
    """Churn risk for every listener active at the latest date.

    The days of each listener are stored first: training, checking and scoring all read
    them, and each would build ``silver`` anew.
    """
    ud = stored(_user_days(silver), f"{new_run_dir(silver.sparkSession, 'churn')}/user-days")
    anchor = ud.agg(F.max("event_date")).scalar()
    train = churn_examples(ud, F.date_sub(anchor, 2 * horizon_days), horizon_days)
    holdout = churn_examples(ud, F.date_sub(anchor, horizon_days), horizon_days)
    current = churn_examples(ud, anchor, horizon_days)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    risk = vector_to_array("probability")[1]
    checked = model.transform(holdout).select("label", risk.alias("risk"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(checked)
    log.info("churn risk: held-out AUC %.4f", auc)
    scored = model.transform(current).select(
        "user_id",
        risk.alias("churn_risk"),
        F.col("days_since_last").cast("int").alias("days_since_last"),
        F.col("active_days_28").cast("int").alias("active_days_28"),
    )
    return ChurnResult(scored=scored, holdout_auc=auc)
