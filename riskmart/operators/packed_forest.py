"""A fitted random forest model that stores each tree as a few arrays.

Spark ML creates several JVM objects per node, serializes them all for each scoring job, and deserializes a copy in
each task. With millions of nodes, that takes minutes and gigabytes. Arrays are broadcast once and read directly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators import forests
from riskmart.operators.binning import Bins
from riskmart.operators.trees import Tree
from riskmart.shipping import ship_library

_TREE_SCHEMA = ", ".join(["number int", *(f"`{name}` binary" for name in Tree._fields)])
_TREE_DTYPES = [field.dtype.newbyteorder("<") for field in Tree.unsplit()]


class PackedForestModel(Model, MLReadable, MLWritable):
    """A pipeline stage that scores ``features`` and adds the same columns as ``RandomForestClassificationModel``."""

    def __init__(self, spark: SparkSession, bins: Bins, trees: Sequence[Tree]):
        super().__init__()
        ship_library(spark)
        self.bins = bins
        self.numFeatures = len(bins.edges)
        self.getNumTrees = len(trees)
        self.featureImportances = DenseVector(
            forests.mean_impurity_importances(
                tree.decreases(len(bins.edges)) for tree in trees
            )
        )
        self._context = spark.sparkContext
        self._trees = spark.sparkContext.broadcast(trees)

    def numbered_trees(self) -> RDD[tuple[int, Tree]]:
        trees = self._trees
        return self._context.range(self.getNumTrees).map(
            lambda tree_id: (tree_id, trees.value[tree_id])
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bins, trees = self.bins, self._trees

        @F.arrow_udf("double")
        def predict_default_probability(vectors: pa.Array) -> pa.Array:
            binned = bins.of(vectors)
            total_votes = sum(
                forests.node_votes(tree).take(tree.leaves(binned))
                for tree in trees.value
            )
            return pa.array(total_votes / forests.VOTE / len(trees.value))

        p_default = predict_default_probability(vector_to_array("features"))
        n_trees = self.getNumTrees
        return dataset.withColumns(
            {
                "rawPrediction": array_to_vector(
                    F.array((1 - p_default) * n_trees, p_default * n_trees)
                ),
                "probability": array_to_vector(F.array(1 - p_default, p_default)),
                "prediction": (p_default > 0.5).cast("double"),
            }
        )

    def write(self) -> MLWriter:
        return _PackedForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PackedForestReader()


class _PackedForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        spark, model = self.sparkSession, self.instance
        self.saveMetadata(
            model,
            path,
            spark,
            {"edges": [edges.tolist() for edges in model.bins.edges]},
        )
        serialized_trees = model.numbered_trees().map(_serialize_tree)
        spark.createDataFrame(
            serialized_trees, _TREE_SCHEMA, verifySchema=False
        ).write.parquet(f"{path}/data")


class _PackedForestReader(MLReader):
    def load(self, path: str) -> PackedForestModel:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        trees_df = spark.read.parquet(f"{path}/data")
        trees = [
            Tree(*map(np.frombuffer, buffers, _TREE_DTYPES))
            for _, *buffers in sorted(trees_df.toLocalIterator())
        ]
        return PackedForestModel(
            spark, Bins(list(map(np.array, metadata["edges"]))), trees
        )._resetUid(metadata["uid"])


def _serialize_tree(numbered: tuple[int, Tree]) -> tuple:
    tree_id, tree = numbered
    return tree_id, *(
        field.astype(dtype).tobytes() for field, dtype in zip(tree, _TREE_DTYPES)
    )
