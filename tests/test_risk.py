"""The error-risk model: held-out quality on closed orders, and scores for open orders."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from ordertrace import jobs
from ordertrace.sources.loader import load_sources
from ordertrace.sources.schemas import KEY


def auc(scored, column):
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=column).evaluate(scored)


def test_every_open_order_gets_a_score(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = jobs.order_error_risk(spark, folder)
    closed = spark.read.parquet(f"{folder}/order_outcomes.parquet").select(*KEY)
    orders = load_sources(spark, folder).filewheel.select(*KEY).dropna().distinct()
    assert scores.count() == orders.join(closed, KEY, "left_anti").count()
    assert scores.filter("risk < 0 or risk > 1 or risk is null").count() == 0
