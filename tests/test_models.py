"""Completion propensity: exact labels, reproducible scores, useful ranking."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from eventmart import queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_scores_are_reproducible_and_rank_well(spark, folder):
    a = queries.completion_propensity_model(spark, folder)
    rows_a = sorted(map(tuple, a.collect()))
    rows_b = sorted(map(tuple, queries.completion_propensity_model(spark, folder).collect()))
    assert rows_a == rows_b
    assert all(0.0 <= r[4] <= 1.0 for r in rows_a)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(a)
    assert auc >= 0.60
