"""Test queries with no SQL equivalent on a small synthetic loan portfolio where only interest rate drives defaults.

Hyperparameter searches are limited to two small candidates here; ``test_model_queries.py`` runs them at full size.
"""

import json
from datetime import date

import numpy as np
import pytest

from riskmart import cli
from riskmart.operators import classifiers, tuning
from riskmart.queries import scores_sql
from riskmart.queries.inputs import read_feature_archive
from riskmart.queries.inputs_sql import IS_TRAIN
from tests.support import get_data_folder, pairwise_auc, run_sql
from tests.test_query_results import REFERENCE_SQL

JUNE = date(2024, 6, 1)
SMALL_MODEL_PARAMS = {
    "maxIter": 1,
    "numTrees": 12,
    "maxDepth": 2,
    "featureSubsetStrategy": "0.8",
}
CHECKS = {}


def shrunk(settings):
    return {
        name: SMALL_MODEL_PARAMS.get(name, value) for name, value in settings.items()
    }


@pytest.fixture(autouse=True)
def small_models(monkeypatch):
    original_candidates = classifiers.HyperparameterSearch.candidates
    original_fit = tuning.Sample.fit
    monkeypatch.setattr(
        classifiers.HyperparameterSearch,
        "candidates",
        lambda search: list(map(shrunk, original_candidates(search)[:2])),
    )
    monkeypatch.setattr(
        tuning.Sample,
        "fit",
        lambda sample, search, settings: original_fit(sample, search, shrunk(settings)),
    )


def register_check(*query_names):
    return lambda check: CHECKS.update(dict.fromkeys(query_names, check))


@register_check(
    "train_boosted_trees", "train_logistic_regression", "train_random_forest"
)
def ranks_later_months(result, folder):
    holdout = result[result.split != "train"]
    assert pairwise_auc(holdout.score, holdout.label) > 0.75


@register_check("model_training_run")
def registers_three_models(result, folder):
    assert (
        len(result) == 3
        and (result.auc_oot > 0.7).all()
        and result.reloaded_auc_oot.equals(result.auc_oot)
    )


@register_check("boosted_trees_search", "logistic_grid_search", "random_forest_search")
def marks_the_best_candidate(result, folder):
    assert len(result) == 2 and result.mean_auc[result.best].tolist() == [
        result.mean_auc.max()
    ]
    assert result.mean_auc.max() > 0.7


@register_check("learning_curve")
def grows_by_tenths(result, folder):
    assert (
        result.train_pct.tolist() == list(range(10, 101, 10))
        and result.mean_rows_used.is_monotonic_increasing
    )


@register_check(
    "logistic_coefficients",
    "feature_importance_comparison",
    "permutation_importance",
    "importance_by_group",
)
def singles_out_the_interest_rate(result, folder):
    result = result.rename(
        columns={
            "weight": "importance",
            "top_importance": "importance",
            "top_feature": "feature",
        }
    )
    assert (
        result.query("feature != 'intercept'").nlargest(1, "importance").feature.item()
        == "interest_rate"
    )


@register_check("score_explanations")
def adds_up_to_the_log_odds(result, folder):
    means = result.groupby(["customer_id", "score"]).contribution.mean().reset_index()
    assert np.allclose(
        80 * means.contribution + result.base_value[0],
        np.log(means.score / (1 - means.score)),
    )
    n_current = run_sql(
        "SELECT * FROM feature_archive WHERE snapshot_date = '2024-06-01'", folder
    ).num_rows
    assert len(result) == 80 * n_current and result.notna().all(axis=None)


@register_check("stratified_split")
def holds_out_a_fifth_of_each_label(result, folder):
    sizes = result.groupby(["split", "label"]).size()
    assert (abs(sizes["test"] - (sizes["test"] + sizes["train"]) / 5) <= 1).all()


@register_check("approx_auc")
def is_near_the_exact_auc(result, folder):
    merged = result.merge(
        run_sql(scores_sql.MODEL_EVALUATION, folder).to_pandas(), how="outer"
    )
    assert len(merged) == len(result) and np.allclose(
        merged.approx_auc, merged.auc, atol=0.002, equal_nan=True
    )


@register_check("approx_customer_counts")
def is_near_the_exact_count(result, folder):
    exact_count_sql = "SELECT snapshot_date, count(DISTINCT customer_id) AS n FROM clickstream GROUP BY ALL"
    merged = result.query("dataset == 'clickstream'").merge(
        run_sql(exact_count_sql, folder).to_pandas()
    )
    assert len(merged) > 0 and np.allclose(merged.approx_customers, merged.n, rtol=0.02)


@register_check("approx_cap_bounds")
def is_near_the_exact_median(result, folder):
    exact_median = run_sql(
        f"SELECT median(interest_rate) FROM feature_archive WHERE {IS_TRAIN}", folder
    )[0][0].as_py()
    assert (
        abs(
            result.query(
                "feature == 'interest_rate' and per_mille == 500"
            ).estimate.item()
            - exact_median
        )
        <= 1
    )


@register_check("variance_inflation")
def flags_a_copied_column(result, folder):
    status = result.set_index("feature").status
    assert (status.age, status.avg_fe_5, status.avg_fe_2) == (
        "infinite",
        "infinite",
        "constant",
    )


@register_check("vif_elimination")
def drops_one_of_two_copies(result, folder):
    assert (
        len({"age", "avg_fe_5"} & set(result.feature[result.removed_in.notna()])) == 1
    )


@register_check("multicollinearity_summary")
def counts_the_copied_pair(result, folder):
    assert result.n_high_pairs.item() >= 1


@pytest.mark.parametrize("name", CHECKS)
def test_query_passes_registered_check(spark, awkward_folder, name):
    CHECKS[name](
        cli.QUERIES[name](spark, awkward_folder).toArrow().to_pandas(), awkward_folder
    )


def test_monthly_run_and_backfill_prediction_counts_match(spark):
    predictions_df = cli.QUERIES["monthly_model_run"](spark, get_data_folder("sf0.001"))
    (backfill_run,) = cli.QUERIES["monthly_catchup_runs"](
        spark, get_data_folder("sf0.001"), JUNE, JUNE
    ).collect()
    assert (
        backfill_run.n_predictions
        == predictions_df.where("model_predictions BETWEEN 0 AND 1").count()
        > 0
    )


def test_all_queries_have_test_coverage():
    tested_separately = {
        "monthly_model_run",
        "monthly_catchup_runs",
        "model_selection_run",
    }
    assert set(cli.QUERIES) == {*REFERENCE_SQL, *CHECKS, *tested_separately}
