"""Test executor-side random forests against Spark ML and across different partitionings."""

from itertools import chain
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import RDD

from riskmart.operators import forests
from riskmart.operators.binning import Block
from riskmart.operators.classifiers import FOREST_SEARCH
from tests.trees import (
    FIXED_FOREST_PARAMS,
    make_synthetic_training_set,
    force_large_dataset_mode,
)


@pytest.fixture(scope="module")
def training(spark):
    return make_synthetic_training_set(spark)


@pytest.mark.parametrize("n_columns", [1, 5])
def test_block_rows_round_trip_through_binary_records(n_columns):
    rng = np.random.default_rng(5)
    row_indices = np.array([0, 3, 4, 19])
    codes = rng.integers(0, 32, (n_columns, 20), np.uint8)
    block = Block(rng.integers(0, 2**40, 20), rng.integers(0, 2, 20, np.int8), codes)
    deserialized = Block.from_records(
        block.records().take(row_indices, axis=0).tobytes(), n_columns
    )
    assert all(map(np.array_equal, deserialized, block.take(row_indices)))


def test_shallow_forest_avoids_row_shuffle_and_merges_histograms_across_blocks(
    spark, training, monkeypatch
):
    def fit_and_collect_nodes(binned):
        trees = forests.grow_forest(
            binned, rules, training.selection, training.n_rows
        ).collect()
        return {
            tree_id: sorted(zip(tree.path, tree.cut, tree.input, tree.size, tree.total))
            for tree_id, tree in trees
        }

    def split_block(block):
        return map(
            block.take, np.array_split(np.arange(len(block.labels)), parallelism)
        )

    rules = training.rules(FOREST_SEARCH, {"numTrees": 3, "maxDepth": 6})
    parallelism = spark.sparkContext.defaultParallelism
    with training.cached():
        expected = fit_and_collect_nodes(training.binned())
        small_blocks = list(
            chain(*map(split_block, training.binned().blocks.collect()))
        )
        monkeypatch.setattr(forests, "BRANCH_ROWS", 400)
        monkeypatch.setattr(forests, "_split_level", Mock(wraps=forests._split_level))
        monkeypatch.delattr(RDD, "groupByKey")
        assert (
            fit_and_collect_nodes(
                training.binned()._replace(
                    blocks=spark.sparkContext.parallelize(
                        small_blocks, len(small_blocks)
                    )
                )
            )
            == expected
        )
    assert {
        call.args[0].getNumPartitions() for call in forests._split_level.call_args_list
    } == {parallelism}
