"""Test batched gradient boosting in shared Spark jobs against individual Spark ML fits."""

import gc
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from riskmart.operators import boosting, tuning
from riskmart.operators.classifiers import BOOSTED_SEARCH
from tests.trees import (
    FIXED_BOOSTING_PARAMS,
    make_synthetic_training_set,
    scores,
    force_large_dataset_mode,
)


def test_large_dataset_learning_curve_matches_individual_fits(spark, monkeypatch):
    training = make_synthetic_training_set(spark)
    expected = tuning.learning_curve(
        training, BOOSTED_SEARCH, FIXED_BOOSTING_PARAMS, folds=2, steps=2
    ).collect()
    force_large_dataset_mode(monkeypatch)
    monkeypatch.setattr(boosting, "MODELS_PER_BATCH", 3)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    actual = tuning.learning_curve(
        training, BOOSTED_SEARCH, FIXED_BOOSTING_PARAMS, folds=2, steps=2
    ).collect()
    assert list(map(tuple, actual)) == [
        pytest.approx(tuple(row), abs=1e-4) for row in expected
    ]


@pytest.mark.parametrize("n_columns", [1, 4, 5])
def test_large_node_histograms_are_exact_with_one_pass_per_column_pair(
    n_columns, monkeypatch
):
    rng = np.random.default_rng(4)
    row_indices = np.arange(0, 9000, 2)
    codes = rng.integers(0, 32, (n_columns, 9000), np.uint8)
    node_indices = rng.integers(0, 3, len(row_indices))
    weights = boosting._ROW + rng.integers(-(2**18), 2**18, len(row_indices))
    expected = np.zeros((n_columns, 3, 32))
    for column, histogram in zip(codes, expected):
        np.add.at(histogram, (node_indices, column[row_indices]), weights)
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    assert np.array_equal(
        boosting._build_histograms(
            codes,
            boosting._pair_code_columns(codes),
            row_indices,
            node_indices,
            weights,
            3,
        ),
        expected,
    )
    assert np.bincount.call_count == (n_columns + 1) // 2


def test_boosting_workers_exclude_imports_from_garbage_collection(spark, monkeypatch):
    force_large_dataset_mode(monkeypatch)
    training = make_synthetic_training_set(spark)
    freeze_count = spark.sparkContext.accumulator(0)

    def record_freeze_count(blocks):
        yield from blocks
        freeze_count.add(gc.get_freeze_count())

    with training.cached():
        binned = training.binned().gathered()
        fit_spec = (
            training.rules(BOOSTED_SEARCH, FIXED_BOOSTING_PARAMS),
            training.selection,
        )
        with boosting.boost(
            binned._replace(blocks=binned.blocks.mapPartitions(record_freeze_count)),
            [fit_spec],
        ):
            assert freeze_count.value > 10_000


def test_small_search_refits_best_model_within_cross_validation_jobs(
    spark, monkeypatch
):
    force_large_dataset_mode(monkeypatch)
    training = make_synthetic_training_set(spark)
    search = replace(
        BOOSTED_SEARCH,
        space={**BOOSTED_SEARCH.space, "maxIter": (2,), "maxDepth": (2,)},
    )
    monkeypatch.setattr(boosting, "_sum_level", Mock(wraps=boosting._sum_level))
    pipeline, best_trial = tuning.tune(training, search)
    assert boosting._sum_level.call_count == 2 * 2
    assert np.array_equal(
        scores(pipeline.stages[-1], training),
        scores(training.fit(search, best_trial.settings), training),
    )
