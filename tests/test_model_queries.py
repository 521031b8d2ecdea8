"""Evaluate the model queries on held-out data using their production settings."""

import pytest

from riskmart.queries import modelling, stores_sql
from tests.support import get_data_folder, pairwise_auc, run_sql

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.1")


@pytest.fixture(scope="module")
def combined(folder):
    return run_sql(stores_sql.COMBINED_STORE, folder).to_pandas(date_as_object=False)


def run_query_to_pandas(query, spark, folder):
    return query(spark, folder).toArrow().to_pandas(date_as_object=False)


@pytest.mark.parametrize(
    "query",
    [
        modelling.train_logistic_regression,
        modelling.train_boosted_trees,
        modelling.train_random_forest,
    ],
)
def test_tuned_model_meets_auc_threshold_on_holdout_months(spark, folder, query):
    scored = run_query_to_pandas(query, spark, folder)
    train = scored[scored.split == "train"]
    holdout = scored[scored.split != "train"]
    assert scored.score.between(0, 1).all()
    assert pairwise_auc(holdout.score, holdout.label) > 0.78
    if query is modelling.train_logistic_regression:
        assert train.score.mean() == pytest.approx(train.label.mean(), abs=0.001)


def test_training_run_registers_three_models_above_auc_threshold(spark, folder):
    registered = run_query_to_pandas(modelling.model_training_run, spark, folder)
    assert len(registered) == 3 and (registered[["auc_test", "auc_oot"]] > 0.76).all(
        axis=None
    )
    assert registered.reloaded_auc_oot.equals(registered.auc_oot)


def test_auc_is_in_expected_range_for_every_penalty(spark, folder):
    report = run_query_to_pandas(modelling.logistic_grid_search, spark, folder)
    assert (
        report.penalty_c.tolist() == [0.01, 0.1, 1, 10, 100]
        and report.mean_auc.between(0.78, 0.87).all()
    )


def test_learning_curve_auc_improves_with_training_size(spark, folder):
    curve = run_query_to_pandas(modelling.learning_curve, spark, folder).set_index(
        "train_pct"
    )
    assert (
        curve.valid_auc[10] < curve.valid_auc[100]
        and 0.78 < curve.valid_auc[100] < 0.87
    )
    assert curve.mean_rows_used.tolist() == pytest.approx(
        list(curve.index / 100 * curve.mean_rows_used[100]), abs=5
    )


def test_permuting_top_feature_reduces_accuracy(spark, folder):
    importances = run_query_to_pandas(modelling.permutation_importance, spark, folder)
    assert (
        len(importances) == 80
        and (importances.baseline_accuracy > 0.74).all()
        and importances.importance.max() > 0.005
    )


@pytest.mark.parametrize(
    "query", [modelling.boosted_trees_search, modelling.random_forest_search]
)
def test_hyperparameter_search_reports_fifty_distinct_candidates(spark, query):
    report = run_query_to_pandas(query, spark, get_data_folder("sf0.01"))
    params = report.drop(columns=["candidate", "n_rows", "mean_auc", "std_auc", "best"])
    assert len(params.drop_duplicates()) == len(report) == 50
    assert (
        report.mean_auc[report.best].tolist() == [report.mean_auc.max()]
        and report.mean_auc.max() > 0.74
    )


def test_monthly_run_meets_auc_threshold_on_current_month(spark, folder, combined):
    current = run_query_to_pandas(modelling.monthly_model_run, spark, folder).query(
        "data_type == 'current'"
    )
    labelled = current.merge(combined, on=["customer_id", "snapshot_date"])
    assert pairwise_auc(labelled.model_predictions, labelled.label) > 0.7


def test_catchup_runs_use_rolling_windows_and_meet_auc_threshold(
    spark, folder, combined
):
    runs = run_query_to_pandas(modelling.monthly_catchup_runs, spark, folder)
    # The out-of-time months of the most recent runs have no labels yet.
    assert len(runs) == 10 and runs.auc_oot.isna().equals(runs.n_oot == 0)
    assert (runs.auc_oot.dropna() > 0.7).all()
    dates = combined.snapshot_date.dt
    for run in runs.itertuples():
        months_before_run = (
            (run.run_date.year - dates.year) * 12 + run.run_date.month - dates.month
        )
        expected_counts = [
            months_before_run.between(*window).sum()
            for window in ((5, 14), (3, 4), (1, 2), (0, 0))
        ]
        assert [run.n_train, run.n_test, run.n_oot, run.n_current] == expected_counts
