"""Test variance inflation factors (VIF) from the correlation matrix against per-feature least-squares fits."""

import numpy as np
import pytest

from riskmart.operators.collinearity import compute_correlations
from riskmart.operators.frames import create_small_df


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(1)
    a, b, c, noise = rng.normal(size=(4, 200))
    return {
        "a": a,
        "b": b * 1e-9,
        "exact_sum": a + b,
        "c": c * 1e6 + 1e12,
        "near_c": c + 0.2 * noise + 0.05 * a,
        "free": rng.normal(size=200),
    }


@pytest.fixture(scope="module")
def correlations(spark, columns):
    records = [(*map(float, row), 0.1, None) for row in zip(*columns.values())]
    names = [*columns, "constant", "empty"]
    df = create_small_df(spark, records, ", ".join(f"{name} double" for name in names))
    return compute_correlations(df, names, discrete=["constant"])


def compute_reference_vif(columns, feature, predictors):
    standardized = {
        name: (values - values.mean()) / values.std()
        for name, values in columns.items()
    }
    design_matrix = np.column_stack(
        [standardized[name] for name in predictors if name != feature]
    )
    residual = (
        standardized[feature]
        - design_matrix
        @ np.linalg.lstsq(design_matrix, standardized[feature], rcond=1e-9)[0]
    )
    return 1 / residual.var()


def test_vif_matches_reference_when_other_features_are_collinear(columns, correlations):
    actual = {
        row.feature: (row.vif, row.status) for row in correlations.inflation().collect()
    }
    assert actual == {
        **dict.fromkeys(("a", "b", "exact_sum"), (None, "infinite")),
        **dict.fromkeys(("constant", "empty"), (None, "constant")),
        **{
            name: (pytest.approx(compute_reference_vif(columns, name, columns)), status)
            for name, status in (("c", "high"), ("near_c", "high"), ("free", "ok"))
        },
    }


def test_elimination_removes_highest_vif_feature_first(columns, correlations):
    actual = {row.feature: row for row in correlations.elimination().collect()}
    remaining = [name for name in columns if name != "exact_sum"]
    max_vif_feature = max(
        remaining, key=lambda name: compute_reference_vif(columns, name, remaining)
    )
    removals = {
        row.feature: row.removed_in
        for row in actual.values()
        if row.status == "removed"
    }
    assert removals == {"exact_sum": 1, max_vif_feature: 2}
    assert actual[max_vif_feature].vif == pytest.approx(
        compute_reference_vif(columns, max_vif_feature, remaining)
    )
    remaining.remove(max_vif_feature)
    for name in remaining:
        assert actual[name].vif == pytest.approx(
            compute_reference_vif(columns, name, remaining)
        )


def test_summary(columns, correlations):
    abs_corr = abs(np.corrcoef(columns["c"], columns["near_c"])[0, 1])
    max_vif = max(
        compute_reference_vif(columns, name, columns) for name in ("c", "near_c")
    )
    assert tuple(correlations.summary().first()) == pytest.approx(
        (200, 8, 1, abs_corr, 2, 3, 5, max_vif)
    )


def test_empty_input(spark):
    empty_correlations = compute_correlations(
        create_small_df(spark, [], "a double, b int"), ["a", "b"], ["b"]
    )
    assert tuple(empty_correlations.summary().first()) == (0, 2, 0, None, 2, 0, 0, None)
    assert [tuple(row) for row in empty_correlations.pairs().collect()] == [
        ("a", "b", None, False, None)
    ]
