"""Test that large-dataset hyperparameter searches and refits match Spark ML under deterministic settings."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)

from riskmart.operators import classifiers, forests, tuning
from tests import trees


@pytest.fixture(scope="module")
def training(spark):
    return trees.make_synthetic_training_set(spark)


def assert_same_trials(training, monkeypatch, search, params):
    search = replace(
        search,
        space={
            **{name: (value,) for name, value in params.items()},
            "maxDepth": (2, 3),
        },
    )
    expected = tuning.build_search_report(training, search).collect()
    trees.force_large_dataset_mode(monkeypatch)
    actual = tuning.build_search_report(training, search).collect()
    assert list(map(tuple, actual)) == [
        pytest.approx(tuple(row), abs=1e-4) for row in expected
    ]


@pytest.mark.parametrize("ranked_by", ["probability", "prediction"])
def test_batched_gbt_search_matches_spark_ml(training, monkeypatch, ranked_by):
    assert_same_trials(
        training,
        monkeypatch,
        replace(classifiers.BOOSTED_SEARCH, ranked_by=ranked_by),
        trees.FIXED_BOOSTING_PARAMS,
    )


def assert_same_model(training, monkeypatch, folder, search, params, model_class):
    expected = training.fit(search, params)
    trees.force_large_dataset_mode(monkeypatch)
    training.fit(search, params).save(str(folder / "model"))
    loaded = model_class.load(str(folder / "model"))
    assert trees.scores(loaded, training) == pytest.approx(
        trees.scores(expected, training), abs=1e-5
    )
    assert loaded.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-5
    )
    assert loaded.totalNumNodes == expected.totalNumNodes
    assert {name: loaded.getOrDefault(name) for name in params} == params


def test_large_dataset_gbt_loads_as_equivalent_spark_ml_model(
    training, monkeypatch, tmp_path
):
    params = trees.FIXED_BOOSTING_PARAMS
    assert_same_model(
        training,
        monkeypatch,
        tmp_path,
        classifiers.BOOSTED_SEARCH,
        params,
        GBTClassificationModel,
    )


def test_large_dataset_forest_loads_as_equivalent_spark_ml_model(
    training, monkeypatch, tmp_path
):
    monkeypatch.setattr(forests, "BRANCH_ROWS", 400)
    params = trees.FIXED_FOREST_PARAMS
    assert_same_model(
        training,
        monkeypatch,
        tmp_path,
        classifiers.FOREST_SEARCH,
        params,
        RandomForestClassificationModel,
    )


def test_executor_side_forest_search_matches_spark_ml(training, monkeypatch):
    assert_same_trials(
        training, monkeypatch, classifiers.FOREST_SEARCH, trees.FIXED_FOREST_PARAMS
    )


@pytest.mark.parametrize("branch_rows", [300, 10_000])
def test_forest_candidates_reuse_shared_trees_without_changing_auc(
    training, monkeypatch, branch_rows
):
    trees.force_large_dataset_mode(monkeypatch)
    monkeypatch.setattr(forests, "BRANCH_ROWS", branch_rows)
    space = {"numTrees": (2, 5), "maxDepth": (3, 30), "bootstrap": (True, False)}
    search = replace(classifiers.FOREST_SEARCH, space=space, draws=5)
    individual_searches = [
        replace(search, space={name: (candidate[name],) for name in space})
        for candidate in search.candidates()
    ]
    with training.cached():
        expected = [
            trial
            for individual_search in individual_searches
            for trial in tuning.cross_validate(training, individual_search)
        ]
        monkeypatch.setattr(forests, "held", Mock(wraps=forests.held))
        assert tuning.cross_validate(training, search) == expected
    assert len({trial.mean_auc for trial in expected}) == 5
    assert forests.held.call_count == len(space["bootstrap"]) * search.folds
