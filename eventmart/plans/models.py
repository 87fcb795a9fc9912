"""Completion propensity: how likely a play is to be completed within a day.

Each play is an example; its label is 1 when the same user completes the same
episode from the play's time up to 24 hours later. The model is a Spark ML
logistic regression trained on plays before a cutoff date, with features drawn
only from silver rows before the cutoff, and it scores every play on or after
the cutoff.

Labels never pair plays with completes: within one (user, episode, day) a
window finds the next complete at or after each play, and the first complete of
the following day covers plays late in the day. The window holds one user's
events of one episode on one day.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.components import stored
from eventmart.session import new_run_dir

log = logging.getLogger("eventmart.models")

DAY_MICROS = 24 * 3600 * 1_000_000

FEATURES = (
    "user_completion_rate",
    "user_log_plays",
    "episode_completion_rate",
    "episode_log_plays",
    "log_length",
    "length_known",
    "hour_sin",
    "hour_cos",
    "weekend",
)


def completion_labels(silver: DataFrame) -> DataFrame:
    """Every play with ``label`` 1 when completed by the same user within 24 hours."""
    key = ["user_id", "episode_id", "event_date"]
    rows = silver.where(F.col("event_type").isin("play", "complete")).select(
        *key, "event_ts", (F.col("event_type") == "complete").cast("int").alias("is_complete")
    )
    following = (
        Window.partitionBy(*key)
        .orderBy("event_ts", "is_complete")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    same_day = rows.withColumn(
        "next_complete",
        F.min(F.when(F.col("is_complete") == 1, F.col("event_ts"))).over(following),
    ).where(F.col("is_complete") == 0)
    first_next_day = (
        rows.where(F.col("is_complete") == 1)
        .groupBy("user_id", "episode_id", F.date_sub("event_date", 1).alias("event_date"))
        .agg(F.min("event_ts").alias("tomorrow_first"))
    )
    labelled = same_day.join(first_next_day, key, "left")
    first = F.coalesce(F.col("next_complete"), F.col("tomorrow_first"))
    within = (F.unix_micros(first) - F.unix_micros("event_ts")) <= DAY_MICROS
    return labelled.select(
        "user_id",
        "episode_id",
        "event_ts",
        "event_date",
        F.coalesce(within, F.lit(False)).cast("int").alias("label"),
    )


def _history_features(silver: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Per-user and per-episode smoothed completion rates and volumes before ``cutoff``."""
    before = silver.where(F.col("event_date") < F.lit(cutoff).cast("date"))
    plays = F.count_if(F.col("event_type") == "play")
    completes = F.count_if(F.col("event_type") == "complete")

    def rates(key: str, prefix: str) -> DataFrame:
        return before.groupBy(key).agg(
            ((completes + 1.0) / (plays + 2.0)).alias(f"{prefix}_completion_rate"),
            F.log1p(plays).alias(f"{prefix}_log_plays"),
        )

    return rates("user_id", "user"), rates("episode_id", "episode")


def _episode_lengths(silver: DataFrame, cutoff: str) -> DataFrame:
    before = silver.where(F.col("event_date") < F.lit(cutoff).cast("date"))
    return before.groupBy("episode_id").agg(F.max("episode_duration_seconds").alias("length"))


def _features(plays: DataFrame, users: DataFrame, episodes: DataFrame, lengths: DataFrame) -> DataFrame:
    hour = F.hour("event_ts") + F.minute("event_ts") / 60.0
    angle = hour * (2.0 * 3.141592653589793 / 24.0)
    out = (
        plays.join(users, "user_id", "left")
        .join(episodes, "episode_id", "left")
        .join(lengths, "episode_id", "left")
    )
    length_ok = F.coalesce(F.col("length") > 0, F.lit(False))
    return out.select(
        "user_id",
        "episode_id",
        "event_ts",
        "label",
        F.coalesce("user_completion_rate", F.lit(0.5)).alias("user_completion_rate"),
        F.coalesce("user_log_plays", F.lit(0.0)).alias("user_log_plays"),
        F.coalesce("episode_completion_rate", F.lit(0.5)).alias("episode_completion_rate"),
        F.coalesce("episode_log_plays", F.lit(0.0)).alias("episode_log_plays"),
        F.when(length_ok, F.log1p("length")).otherwise(0.0).alias("log_length"),
        length_ok.cast("double").alias("length_known"),
        F.sin(angle).alias("hour_sin"),
        F.cos(angle).alias("hour_cos"),
        (F.weekday("event_ts") >= 5).cast("double").alias("weekend"),
    )


@dataclass(frozen=True)
class PropensityResult:
    scored: DataFrame
    model: PipelineModel
    auc: float


def completion_propensity(
    silver: DataFrame, cutoff: str = "2024-03-18", model_dir: str | None = None, reg: float = 0.01
) -> PropensityResult:
    """Train on plays before ``cutoff`` and score plays on or after it.

    With ``model_dir`` the fitted pipeline is saved there, with a metadata file
    naming the cutoff, the features and the area under the ROC curve measured
    on the scored plays.

    The events and then the features are stored, since labels, rates, training and scoring
    each read them and would build ``silver`` anew.
    """
    run = new_run_dir(silver.sparkSession, "completion")
    silver = stored(
        silver.select("user_id", "episode_id", "event_type", "event_ts", "event_date", "episode_duration_seconds"),
        f"{run}/events",
    )
    labelled = completion_labels(silver)
    users, episodes = _history_features(silver, cutoff)
    lengths = _episode_lengths(silver, cutoff)
    data = stored(_features(labelled, users, episodes, lengths), f"{run}/features")
    cut = F.lit(cutoff).cast("date")
    train = data.where(F.to_date("event_ts") < cut)
    test = data.where(F.to_date("event_ts") >= cut)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test).select(
        "user_id",
        "episode_id",
        "event_ts",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)
    log.info("completion propensity: AUC %.4f on plays from %s", auc, cutoff)
    if model_dir:
        model.write().overwrite().save(f"{model_dir}/pipeline")
        meta = {
            "cutoff": cutoff,
            "features": list(FEATURES),
            "auc": auc,
            "trained_at": dt.datetime.now(dt.UTC).isoformat(),
        }
        spark = silver.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "value string").write.mode("overwrite").text(
            f"{model_dir}/metadata"
        )
    return PropensityResult(scored=scored, model=model, auc=auc)
