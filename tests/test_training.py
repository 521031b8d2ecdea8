"""Test model training on a small loan portfolio where only interest rate drives defaults."""

import json
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from riskmart import catalog
from riskmart.operators import classifiers, tuning
from riskmart.operators.preprocessing import PreprocessingModel, Preprocessor
from riskmart.periods import ModelCalendar
from tests import awkward
from tests.support import make_source_df, pairwise_auc

CALENDAR = ModelCalendar.at("2024-06-01")
SMALL_BOOSTED = replace(
    classifiers.BOOSTED_SEARCH,
    space={"maxIter": (3,), "maxDepth": (1, 2), "subsamplingRate": (0.8,)},
)
SMALL_LOGISTIC = replace(classifiers.LOGISTIC_SEARCH, space={"C": (0.1,)}, folds=2)
SMALL_FOREST = replace(
    classifiers.FOREST_SEARCH,
    space={"numTrees": (20,), "maxDepth": (4,), "featureSubsetStrategy": ("0.5",)},
)


@pytest.fixture(scope="module")
def book(spark):
    return make_source_df(spark, "feature_archive", awkward.make_archive_rows(800))


@pytest.fixture(scope="module")
def training(book):
    return tuning.build_training_set(CALENDAR.train.of(book))


def collect_as_arrays(sample):
    rows = sample.rows.collect()
    return np.array([row.features.toArray() for row in rows]), np.array(
        [row.label for row in rows]
    )


def test_preprocessed_features_are_standardized_and_non_null(training):
    feature_matrix, _ = collect_as_arrays(training)
    values_by_feature = dict(zip(catalog.TREATED_FEATURES, feature_matrix.T))
    assert feature_matrix.shape[1] == 80 and np.isfinite(feature_matrix).all()
    for feature in ("avg_fe_1", "avg_fe_2"):
        assert not values_by_feature[feature].any()
    for feature in ("age", "dti", "num_of_loan"):
        assert (
            values_by_feature[feature].mean(),
            values_by_feature[feature].std(),
        ) == pytest.approx((0, 1), abs=1e-9)


def test_preprocessing_model_round_trips_through_table(spark, training):
    assert (
        PreprocessingModel.from_table(training.preprocessing.to_table(spark))
        == training.preprocessing
    )


def test_folds_are_evenly_sized_and_stratified(training):
    validation_folds = [training.fold(fold, 3)[1] for fold in range(3)]
    for sample in validation_folds:
        _, labels = collect_as_arrays(sample)
        assert (len(labels), labels.sum()) == (sample.n_rows, sample.n_bad)
        assert (
            abs(sample.n_rows - training.n_rows / 3) < 1
            and abs(sample.n_bad - training.n_bad / 3) < 1
        )


def test_search_reports_all_candidates_and_flags_best(training):
    report = tuning.build_search_report(
        training, replace(SMALL_LOGISTIC, space={"C": (0.001, 0.1)})
    ).collect()
    assert [row.best for row in report] == [
        row.mean_auc == max(other.mean_auc for other in report) for row in report
    ]
    assert all(
        0.7 < row.mean_auc < 1 and row.n_rows == training.n_rows for row in report
    )


@pytest.mark.parametrize(
    "search",
    [classifiers.WIDE_BOOSTED_SEARCH, classifiers.WIDE_FOREST_SEARCH],
    ids=["boosted", "forest"],
)
def test_wide_search_fits_fifty_sampled_candidates_on_five_folds(
    training, search, monkeypatch
):
    fit_calls = []
    monkeypatch.setattr(
        tuning.Sample,
        "fit",
        lambda sample, search, settings: fit_calls.append(json.dumps(settings)),
    )
    monkeypatch.setattr(tuning.Sample, "auc", lambda *_: 0.5)
    report_df = tuning.build_search_report(training, search)
    assert (
        Counter(fit_calls) == dict.fromkeys(map(json.dumps, search.candidates()), 5)
        and len(fit_calls) == 250
    )
    for name, values in classifiers.to_report_params(search.space).items():
        assert {row[name] for row in report_df.collect()} == set(values)
    assert not training.rows.is_cached


def test_search_can_rank_by_predicted_labels(training):
    model = training.fit(SMALL_LOGISTIC, {"C": 0.1})
    predictions = model.transform(training.rows).select("prediction", "label").toArrow()
    auc = training.auc(replace(SMALL_LOGISTIC, ranked_by="prediction"), model)
    assert auc == pytest.approx(
        pairwise_auc(predictions["prediction"], predictions["label"])
    )


def test_preprocessor_works_as_spark_ml_pipeline_stage(book):
    pipeline_model = Pipeline(
        stages=[Preprocessor(), LogisticRegression(regParam=0.1)]
    ).fit(CALENDAR.train.of(book))
    assert (
        BinaryClassificationEvaluator().evaluate(
            pipeline_model.transform(CALENDAR.oot.of(book))
        )
        > 0.75
    )


def test_learning_curve(training):
    curve = tuning.learning_curve(
        training, SMALL_FOREST, SMALL_FOREST.candidates()[0], folds=2, steps=2
    ).collect()
    assert [row.train_pct for row in curve] == [50, 100]
    assert [row.mean_rows_used for row in curve] == pytest.approx(
        [training.n_rows / 4, training.n_rows / 2], abs=1
    )
    assert curve[-1].train_auc > curve[-1].valid_auc > 0.75
    auc_gap = curve[-1].train_auc - curve[-1].valid_auc
    assert {row.diagnosis for row in curve} == {
        "overfit" if auc_gap > 0.05 else "balanced"
    }
