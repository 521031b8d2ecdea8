"""Fitted models are serialized to executors, so they must not reference the SparkSession used to fit them."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from riskmart.operators import classifiers, tuning


@pytest.fixture
def observed(spark):
    df = spark.range(40).selectExpr("int(id % 2) AS label")
    df = df.withColumn("features", array_to_vector(F.expr("array(double(label))")))
    observation = Observation()
    df.observe(observation, F.sum("label").alias("n_bad")).collect()
    return tuning.Sample(df, 20, observation.get["n_bad"])


def test_random_forest_scores_in_session_with_observed_metrics(observed):
    model = observed.fit(classifiers.FOREST_SEARCH, {"numTrees": 3})
    assert observed.auc(classifiers.FOREST_SEARCH, model) == 1


def test_logistic_regression_scores_in_session_with_observed_metrics(observed):
    model = observed.fit(classifiers.LOGISTIC_SEARCH, {"C": 1.0})
    assert observed.auc(classifiers.LOGISTIC_SEARCH, model) == 1
