"""Exact Shapley (SHAP) values for a gradient-boosted model's log-odds (Lundberg, Erion and Lee, 2018).

A split on a feature outside the coalition averages its branches by their training weights. A leaf's contribution
then depends only on which of the few feature conditions on its path a row satisfies, so it is precomputed in a lookup
table, and explaining a row takes one lookup per leaf. Rows are processed within their partitions, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators.scoring import TrainedModel
from riskmart.session import new_scratch_path

# Maps each feature on a root-to-leaf path to its interval (low, high] and the fraction of training weight within it.
_Path = Mapping[int, tuple[float, float, float]]


def _leaves(
    spark: SparkSession, model: GBTClassificationModel
) -> Iterator[tuple[float, _Path]]:
    """Yield the log-odds and path of every leaf. PySpark exposes tree nodes only through the saved model."""
    model_dir = new_scratch_path(spark)
    model.save(model_dir)
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{model_dir}/data").collect()
    }

    def traverse(
        tree_id: int, node_id: int, path: _Path
    ) -> Iterator[tuple[float, _Path]]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            yield node.prediction, path
            return
        feature_index, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, cover_fraction = path.get(feature_index, (-math.inf, math.inf, 1.0))
        left_weight, right_weight = (
            nodes[tree_id, child_id].impurityStats[0]
            for child_id in (node.leftChild, node.rightChild)
        )
        yield from traverse(
            tree_id,
            node.leftChild,
            {
                **path,
                feature_index: (
                    low,
                    min(high, threshold),
                    cover_fraction * left_weight / (left_weight + right_weight),
                ),
            },
        )
        yield from traverse(
            tree_id,
            node.rightChild,
            {
                **path,
                feature_index: (
                    max(low, threshold),
                    high,
                    cover_fraction * right_weight / (left_weight + right_weight),
                ),
            },
        )

    # Spark computes the probability as sigmoid(2 * weighted sum of tree predictions), hence the factor of 2.
    for tree_id, tree_weight in enumerate(model.treeWeights):
        yield from (
            (2 * tree_weight * leaf_value, path)
            for leaf_value, path in traverse(tree_id, 0, {})
        )


def _build_shapley_table(cover_fractions: np.ndarray) -> np.ndarray:
    """Build a table of each feature's Shapley value for reaching a leaf, indexed by bitmask of satisfied conditions."""
    n_features = len(cover_fractions)
    subsets = np.arange(1 << n_features)[:, None] >> np.arange(n_features) & 1
    reach_probabilities = np.where(
        subsets[None, :, :], subsets[:, None, :], cover_fractions
    ).prod(axis=2)
    weights = np.array(
        [
            1 / (n_features * math.comb(n_features - 1, subset_size))
            for subset_size in range(n_features)
        ]
    )
    return reach_probabilities @ (
        (2 * subsets - 1) * weights[subsets.sum(axis=1, keepdims=True) - subsets]
    )


def explain_scores(model: TrainedModel, df: DataFrame) -> DataFrame:
    """Return each feature's ``contribution`` to the log-odds of ``score``, with one row per input row and feature.

    An input row's contributions plus ``base_value`` sum to its log-odds.
    """
    if not isinstance(getattr(model, "classifier", None), GBTClassificationModel):
        raise TypeError(f"{model.name} is not a model of boosted trees")
    base_value, leaf_tables = 0.0, []
    for leaf_value, path in _leaves(df.sparkSession, model.classifier):
        low, high, cover_fractions = np.array(list(path.values())).reshape(-1, 3).T
        base_value += leaf_value * float(cover_fractions.prod())
        if path:
            leaf_tables.append(
                (
                    list(path),
                    low[:, None],
                    high[:, None],
                    leaf_value * _build_shapley_table(cover_fractions).T,
                )
            )
    n_features = len(model.inputs)

    @F.arrow_udf("array<double>")
    def compute_shap_values(vectors: pa.Array) -> pa.Array:
        feature_values = vectors.flatten().to_numpy().reshape(-1, n_features).T.copy()
        shap_values = np.zeros_like(feature_values)
        for feature_indices, low, high, table in leaf_tables:
            in_interval = (feature_values[feature_indices] > low) & (
                feature_values[feature_indices] <= high
            )
            shap_values[feature_indices] += table[
                :, (1 << np.arange(len(feature_indices))) @ in_interval
            ]
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * n_features, shap_values.T.ravel()
        )

    scored_df = model.score(df, "features").withColumn(
        "input_value", vector_to_array("features")
    )
    feature_structs = F.arrays_zip(
        F.lit(model.inputs).alias("feature"), "input_value", "contribution"
    )
    contributions_df = scored_df.withColumn(
        "contribution", compute_shap_values("input_value")
    ).select(
        "customer_id",
        "snapshot_date",
        F.col("model_predictions").alias("score"),
        F.inline(feature_structs),
    )
    return contributions_df.withColumn("base_value", F.lit(base_value)).select(
        "customer_id",
        "snapshot_date",
        "feature",
        "input_value",
        "score",
        "base_value",
        "contribution",
    )


def mean_abs_contributions(contributions_df: DataFrame) -> DataFrame:
    """Compute feature importance as the mean absolute contribution per feature."""
    return contributions_df.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution")
    )
