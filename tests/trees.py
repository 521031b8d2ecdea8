"""Synthetic training set with low-cardinality features, so all bin edges match those chosen by Spark ML."""

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array

from riskmart.operators import tuning
from riskmart.operators.cells import as_doubles
from riskmart.operators.frames import create_small_df
from riskmart.operators.preprocessing import PreprocessingModel
from riskmart.session import materialize

INPUT_COLUMNS = ("a", "b", "c", "flag", "other_flag", "constant")
# Hyperparameters that make training deterministic.
FIXED_FOREST_PARAMS = dict(
    numTrees=2,
    maxDepth=5,
    minInstancesPerNode=25,
    featureSubsetStrategy="all",
    bootstrap=False,
)
FIXED_BOOSTING_PARAMS = dict(
    maxIter=3, maxDepth=3, minInstancesPerNode=25, stepSize=0.2, minInfoGain=0.002
)


def make_synthetic_df(spark, n_rows, seed):
    rng = np.random.default_rng(seed)
    features = rng.integers(0, (30, 9, 5, 2, 2, 1), (n_rows, len(INPUT_COLUMNS)))
    risk_scores = (
        features[:, 0] / 6
        + (features[:, 1] - 4) * (features[:, 2] - 2) / 3
        + features[:, 3]
        + rng.normal(0, 1, n_rows)
    )
    rows = [
        (row_id, *row, int(score > 3.5))
        for row_id, (row, score) in enumerate(zip(features.tolist(), risk_scores))
    ]
    return create_small_df(
        spark,
        rows,
        f"number int, {', '.join(f'{name} int' for name in INPUT_COLUMNS)}, label int",
    )


def make_synthetic_training_set(spark, n_rows=1500):
    df = make_synthetic_df(spark, n_rows, seed=1)
    n_bad = df.filter("label = 1").count()
    indexed_df = df.selectExpr(
        "*", "row_number() OVER (ORDER BY label, number) - 1L AS position"
    )
    features_df = indexed_df.select(
        "position",
        array_to_vector(as_doubles(INPUT_COLUMNS)).alias("features"),
        "label",
    )
    return tuning.TrainingSet(
        materialize(features_df.repartition(3)),
        n_rows - n_bad,
        n_bad,
        PreprocessingModel((), {}, INPUT_COLUMNS),
    )


def force_large_dataset_mode(monkeypatch):
    """Treat every training set as large and make any attempt to fit with Spark ML raise an error."""
    monkeypatch.setattr(tuning, "SMALL_SET_ROWS", 0)
    monkeypatch.delattr(tuning.Sample, "fit")


def scores(model, training_set):
    scores_df = (
        model.transform(training_set.rows)
        .orderBy("position")
        .select(vector_to_array("probability")[1])
    )
    return scores_df.toArrow()[0].to_numpy()
