"""The three model families and their hyperparameter search spaces."""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any, Literal

from pyspark.ml.classification import (
    Classifier,
    LogisticRegression,
    LogisticRegressionModel,
)

from riskmart.operators.ensembles import BoostedTrees, Forest, without_summary

Hyperparameters = Mapping[str, Any]

SEED = 88
# The maximum tree depth that Spark supports, used to mean "no limit".
MAX_TREE_DEPTH = 30
# Report column name for each hyperparameter.
PARAM_COLUMNS = {
    "C": "penalty_c",
    "maxIter": "n_trees",
    "numTrees": "n_trees",
    "maxDepth": "max_depth",
    "stepSize": "learning_rate",
    "subsamplingRate": "row_share",
    "featureSubsetStrategy": "inputs_per_split",
    "minInstancesPerNode": "min_leaf_rows",
    "minInfoGain": "min_split_gain",
}


def to_report_params(settings: Hyperparameters) -> dict[str, Any]:
    """Return the hyperparameters keyed by their report column names."""
    return {PARAM_COLUMNS.get(name, name): value for name, value in settings.items()}


def boosted_trees(settings: Hyperparameters, n_rows: int) -> Classifier:
    """Build a gradient-boosted trees classifier with logistic loss."""
    return BoostedTrees(lossType="logistic", seed=SEED, **settings)


def random_forest(settings: Hyperparameters, n_rows: int) -> Classifier:
    """Build a random forest classifier."""
    # Without cached node ids, Spark sends the whole forest grown so far to the executors at every level.
    return Forest(cacheNodeIds=True, seed=SEED, **settings)


class _Logistic(LogisticRegression):
    def _create_model(self, java_model) -> LogisticRegressionModel:
        return LogisticRegressionModel(without_summary(java_model))


def logistic_regression(settings: Hyperparameters, n_rows: int) -> Classifier:
    """Build an L2-regularized logistic regression without feature standardization.

    The objective is ``C`` times the summed log loss, plus half the sum of squared weights.
    """
    # Spark averages the loss over rows, so the penalty is divided by the row count to get the same objective.
    penalty = 1 / (settings["C"] * n_rows)
    return _Logistic(
        regParam=penalty,
        standardization=False,
        maxIter=1000,
        tol=settings.get("tol", 1e-4),
    )


@dataclass(frozen=True)
class ModelFamily:
    """A type of classifier.

    ``name`` is the prefix of its saved models, and ``title`` is its label in reports. ``build`` creates
    an estimator from hyperparameters and a row count. Below ``fewest_rows_per_task``, a training task
    is mostly overhead. ``tree_count`` names the hyperparameter for the number of trees, if any.
    """

    name: str
    title: str
    build: Callable[[Hyperparameters, int], Classifier]
    fewest_rows_per_task: int
    tree_count: str | None = None

    def n_trees(self, settings: Hyperparameters) -> int:
        return settings[self.tree_count] if self.tree_count else 0


BOOSTED_TREES = ModelFamily(
    "gbt", "boosted_trees", boosted_trees, 12_000, tree_count="maxIter"
)
LOGISTIC_REGRESSION = ModelFamily(
    "logreg", "logistic_regression", logistic_regression, 25_000
)
RANDOM_FOREST = ModelFamily(
    "rf", "random_forest", random_forest, 2_500, tree_count="numTrees"
)


@dataclass(frozen=True)
class HyperparameterSearch:
    """A model family and its search space, from which ``draws`` candidates (default: all) are fitted on each fold.

    Candidates are compared by the AUC of their ``probability``, or of their 0/1 ``prediction``.
    """

    family: ModelFamily
    space: Mapping[str, Sequence]
    folds: int
    draws: int | None = None
    seed: int = 42
    ranked_by: Literal["probability", "prediction"] = "probability"

    def candidates(self) -> list[Hyperparameters]:
        """Return the full parameter grid, or a sample without replacement if ``draws`` is set."""
        grid = [
            dict(zip(self.space, values)) for values in product(*self.space.values())
        ]
        return (
            grid
            if self.draws is None
            else random.Random(self.seed).sample(grid, len(grid))[: self.draws]
        )


REGULARIZATION_GRID = {"C": (0.01, 0.1, 1.0, 10.0, 100.0)}

# Quick searches for the monthly run.
BOOSTED_SEARCH = HyperparameterSearch(
    BOOSTED_TREES,
    {
        "maxIter": (50, 100),
        "maxDepth": (3, 4),
        "stepSize": (0.1, 0.2),
        "subsamplingRate": (0.8,),
        "featureSubsetStrategy": ("0.8",),
        # Spark's boosting does not regularize leaf values, so prevent single-row leaves.
        "minInstancesPerNode": (5,),
    },
    folds=2,
    draws=2,
)
LOGISTIC_SEARCH = HyperparameterSearch(
    LOGISTIC_REGRESSION, REGULARIZATION_GRID, folds=3
)
FOREST_SEARCH = HyperparameterSearch(
    RANDOM_FOREST,
    {
        "numTrees": (100, 200),
        "maxDepth": (10, 20),
        "minInstancesPerNode": (1, 2),
        "featureSubsetStrategy": ("sqrt", "log2"),
    },
    folds=2,
    draws=2,
)
MONTHLY_SEARCHES = (BOOSTED_SEARCH, LOGISTIC_SEARCH, FOREST_SEARCH)

# Thorough searches for model development.
WIDE_BOOSTED_SEARCH = HyperparameterSearch(
    BOOSTED_TREES,
    {
        "maxIter": (50, 100, 200),
        "maxDepth": (3, 4, 5, 6),
        "stepSize": (0.01, 0.05, 0.1, 0.2),
        "subsamplingRate": (0.7, 0.8, 0.9),
        "featureSubsetStrategy": ("0.7", "0.8", "0.9"),
        "minInstancesPerNode": (1, 3, 5),
        # The split penalty. Spark normalizes gain by the node's row count, hence the small values.
        "minInfoGain": (0.0, 0.001, 0.002),
    },
    folds=5,
    draws=50,
)
WIDE_LOGISTIC_SEARCH = HyperparameterSearch(
    LOGISTIC_REGRESSION, REGULARIZATION_GRID, folds=5
)
WIDE_FOREST_SEARCH = HyperparameterSearch(
    RANDOM_FOREST,
    {
        "numTrees": (100, 200, 300),
        "maxDepth": (5, 10, 20, MAX_TREE_DEPTH),
        "minInstancesPerNode": (1, 2, 4),
        "featureSubsetStrategy": ("sqrt", "log2"),
        "bootstrap": (True, False),
    },
    folds=5,
    draws=50,
)
WIDE_SEARCHES = (WIDE_BOOSTED_SEARCH, WIDE_LOGISTIC_SEARCH, WIDE_FOREST_SEARCH)
