"""Turning trees that were grown on binned rows into ordinary Spark ML models, by way of Spark's saved format."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

from pyspark import RDD
from pyspark.ml.classification import (
    ClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from riskmart.operators.binning import Bins
from riskmart.operators.ensembles import BoostedTrees, Forest
from riskmart.operators.frames import create_small_df
from riskmart.operators.trees import RESIDUAL_UNIT, Rules, Tree
from riskmart.session import new_scratch_path
from riskmart.sources.storage import Storage

_BOOSTED_TREE_CLASS = "regression.DecisionTreeRegressionModel"
_FOREST_TREE_CLASS = "classification.DecisionTreeClassificationModel"
_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def _iter_node_rows(tree: Tree, bins: Bins, boosted: bool) -> Iterator[tuple]:
    columns = (
        tree.input,
        tree.cut,
        tree.left,
        tree.size,
        tree.total,
        tree.means,
        tree.gains,
    )
    for number, (slot, cut, left, size, total, mean, gain) in enumerate(
        zip(*(each.tolist() for each in columns))
    ):
        if boosted:
            # Neither splitting nor scoring needs the squares of the residuals, so a node's own variance is unknown.
            described = (
                mean * RESIDUAL_UNIT,
                math.nan,
                [float(size), total * RESIDUAL_UNIT, math.nan],
                size,
            )
        else:
            described = (
                float(mean > 0.5),
                2 * mean * (1 - mean),
                [float(size - total), float(total)],
                size,
            )
        if left:
            split = slot, [float(bins.edges[slot][cut])], -1
            yield number, *described, gain * (
                RESIDUAL_UNIT**2 if boosted else 2
            ), left, left + 1, split
        else:
            yield number, *described, -1.0, -1, -1, (-1, [], -1)


def to_spark_model(
    spark: SparkSession,
    estimator: BoostedTrees | Forest,
    bins: Bins,
    trees: RDD[tuple[int, Tree]],
) -> ClassificationModel:
    """The estimator's kind of model, made of the numbered trees. It scores feature vectors without this library."""
    boosted = isinstance(estimator, BoostedTrees)
    rules = Rules.of(estimator, len(bins.edges))
    kind = GBTClassificationModel if boosted else RandomForestClassificationModel
    tree_kind = _BOOSTED_TREE_CLASS if boosted else _FOREST_TREE_CLASS

    def metadata(name: str, uid: str, **sizes: int) -> str:
        stamp = {
            "class": f"org.apache.spark.ml.{name}",
            "uid": uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **stamp,
                "paramMap": {"impurity": estimator.getImpurity()},
                "defaultParamMap": {},
                **sizes,
            }
        )

    folder = new_scratch_path(spark)
    sizes = {"numFeatures": rules.n_inputs, "numClasses": 2, "numTrees": rules.n_trees}
    described = metadata(f"classification.{kind.__name__}", estimator.uid, **sizes)
    Storage(spark).write_text(f"{folder}/metadata/part-00000", described)
    listed = [
        (n, metadata(tree_kind, f"{estimator.uid}_{n}"), rules.tree_weight(n))
        for n in range(rules.n_trees)
    ]
    create_small_df(spark, listed, _TREE_METADATA_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/treesMetadata"
    )
    nodes = trees.flatMapValues(lambda tree: _iter_node_rows(tree, bins, boosted))
    spark.createDataFrame(nodes, _NODE_SCHEMA, verifySchema=False).write.parquet(
        f"{folder}/data"
    )
    return estimator._copyValues(
        estimator._create_model(kind.read()._jread.load(folder))
    )
