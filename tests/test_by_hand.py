"""Test reports against hand-calculated results on small synthetic inputs, on both sides of each threshold."""

from datetime import date
from math import e, log

import pytest
from pyspark.sql import functions as F

from riskmart import catalog
from riskmart.operators import (
    audit,
    evidence,
    outliers,
    portfolio,
    preprocessing,
    statistics,
    store_audit,
)
from riskmart.operators.comparison import DatasetComparison
from riskmart.operators.frames import create_small_df
from riskmart.operators.labels import LabelDefinition
from riskmart.operators.preprocessing import TreatmentConfig
from tests.support import make_source_df

JANUARY, FEBRUARY, MARCH, APRIL, JULY = (
    date(2024, month, 1) for month in (1, 2, 3, 4, 7)
)


def numbers(spark, **columns):
    rows = [
        [None if value is None else float(value) for value in row]
        for row in zip(*columns.values(), strict=True)
    ]
    df = create_small_df(spark, rows, ", ".join(f"{name} double" for name in columns))
    return df.withColumns({"snapshot_date": F.lit(JANUARY), "customer_id": F.lit("a")})


def collect_by_key(df, key_column, *value_columns):
    return {row[0]: row[1:] for row in df.select(key_column, *value_columns).collect()}


def test_numeric_drift_distributions_and_missing_values(spark):
    # Eight values give four bins of width 2; sixteen values give five bins.
    reference_df = numbers(spark, age=[0, 2, 4, 8] + [None] * 4, dti=[0] * 4 + [10] * 4)
    current_df = numbers(spark, age=[0, 1.9, 2, 6] + [None] * 4, dti=[0] * 6 + [10] * 2)
    comparison = DatasetComparison(reference_df, current_df)
    assert collect_by_key(
        comparison.column_drift, "column_name", "psi", "drifted", "drifted_share"
    ) == {
        "age": (pytest.approx(0.25 * log(2) + 0.2499 * log(2500)), True, 0.5),
        "dti": (pytest.approx(0.25 * log(3)), False, 0.5),
    }
    bins_df = comparison.column_distributions().filter("column_name = 'age'")
    assert collect_by_key(bins_df, "bin_low", "n_reference", "n_current") == {
        0: (1, 2),
        2: (1, 1),
        4: (1, 0),
        6: (1, 1),
    }
    missing_df = comparison.missing_values().filter("dataset = 'current'")
    assert collect_by_key(missing_df, "column_name", "n_missing", "missing_share") == {
        "age": (4, 0.5),
        "dti": (0, 0),
    }


def test_iqr_outliers_and_advice(spark):
    # The quartiles are 0 and 2, so the IQR bounds are -3 and 5.
    def make_values_with_outliers(count):
        return [-3] + [0] * 49 + [2] * (49 - count) + [5] + [5.01] * count

    columns = {f"n{count}": make_values_with_outliers(count) for count in (1, 2, 5, 6)}
    report = outliers.detect_iqr_outliers(numbers(spark, **columns), list(columns))
    assert collect_by_key(
        report, "n_outliers", "lower_bound", "upper_bound", "advice", "high_outliers"
    ) == {
        1: (-3, 5, "ok", False),
        2: (-3, 5, "investigate", False),
        5: (-3, 5, "investigate", False),
        6: (-3, 5, "cap_or_transform", True),
    }


def test_zscore_outliers(spark):
    # A single value that differs from n equal values is sqrt(n) standard deviations from the mean.
    df = numbers(spark, below=[1] + [0] * 8 + [None] * 2, above=[1] + [0] * 10)
    report = outliers.detect_zscore_outliers(df, ["below", "above"])
    assert collect_by_key(report, "feature", "n_values", "n_outliers") == {
        "below": (9, 0),
        "above": (11, 1),
    }


def test_discrete_outliers(spark):
    # With median 5 and MAD 1, the modified z-score is 3.37 for 10 and 4.05 for 11. A frequency of 2/200 is not rare.
    common_values = [4, 5, 6] * 66
    df = numbers(spark, calm=[*common_values, 10, 10], odd=[*common_values, 10, 11])
    report = outliers.detect_discrete_outliers(
        df, ["calm", "odd"], limits={"calm": 10, "odd": 10}
    )
    assert collect_by_key(report, "feature", *report.columns[-6:]) == {
        "calm": (5, 1, 0, 0, 0, 0),
        "odd": (5, 1, 2, 1, 1, 1),
    }


def test_log_transform_applies_only_to_skewed_features_and_round_trips(spark):
    # A two-valued column has skewness 0.41 with a 40/60 split and 0.87 with a 30/70 split.
    shifts = preprocessing.fit_log_shifts(
        numbers(spark, mild=[0] * 6 + [1] * 4, x=[-2] * 7 + [1] * 3), ["mild", "x"]
    )
    assert shifts == {"x": 3}
    report = preprocessing.round_trip_log_transform(numbers(spark, x=[-3, 5]), shifts)
    assert collect_by_key(report, "raw_value", "transformed", "restored") == {
        -3: (None, None),
        5: pytest.approx((log(8), 5)),
    }


def test_skewness_change_statuses(spark):
    df = numbers(
        spark,
        evened=[0] * 5 + [1] * 4 + [90],
        eased=[0] * 7 + [1] * 2 + [90],
        kept=[0] * 8 + [1] * 2,
        tilted=[0] * 3 + [1] * 4 + [2] * 3,
    )
    cap_treatments = tuple(
        preprocessing.Treatment(name, 0.0, cap_high=1.0) for name in df.columns[:4]
    )
    report = preprocessing.skewness_change(
        df, preprocessing.PreprocessingModel(cap_treatments, {})
    )
    assert collect_by_key(report, "feature", "skew_after", "status", "remaining") == {
        "evened": (pytest.approx(0), "much_better", "low"),
        "eased": (pytest.approx(0.4 / 0.21**0.5), "better", "moderate"),
        "kept": (pytest.approx(1.5), "similar", "high"),
        "tilted": (pytest.approx(-0.4 / 0.21**0.5), "worse", "moderate"),
    }


def test_preprocessing_accepts_any_numeric_column_and_rejects_others(spark):
    train_df = numbers(
        spark,
        even=[1, 2, 3, 4, 5, None],
        skewed=[0, 0, 0, 0, e - 1, None],
        empty=[None] * 6,
    )
    configs = {
        "even": TreatmentConfig(0.25, 0.75, 0.5, 0.5),
        "skewed": TreatmentConfig(0, 1, log_above=0.5),
        "empty": TreatmentConfig(0, 1),
    }
    df = numbers(spark, even=[-9, 9, None], skewed=[-9, 9, None], empty=[-9, 9, None])
    transformed_df = preprocessing.cap_and_log(
        df, preprocessing.fit_caps_and_logs(train_df, configs)
    )
    assert [row[:3] for row in transformed_df.collect()] == [
        (1, 0, -9),
        (5, pytest.approx(1), 9),
        (None, None, None),
    ]
    assert (
        preprocessing.fit_preprocessing(train_df, {"even": "click"})
        .treatments[0]
        .center
        == 3
    )
    with pytest.raises(ValueError, match="absent, customer_id"):
        preprocessing.fit_caps_and_logs(
            train_df, dict.fromkeys(["absent", "customer_id"], TreatmentConfig(0, 1))
        )


@pytest.mark.parametrize("colliding", [False, True])
def test_duplicate_columns_are_equal_row_by_row(spark, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(statistics, "fingerprint", lambda: F.lit(0))
    columns = {
        "b": [0, 1, None],
        "a": [-0.0, 1, None],
        "swapped": [1, 0, None],
        "x": [0, 1, 0],
        "y": [0, 1, 0],
    }
    pairs_df = statistics.duplicate_columns(
        numbers(spark, **columns), list(columns), "snapshot_date"
    )
    assert sorted(row[1:] for row in pairs_df.collect()) == [("a", "b"), ("x", "y")]


def test_weight_of_evidence(spark):
    df = numbers(spark, x=[1, 1, 1, 2, None], label=[0, 0, 1, 1, 0])
    expected = {0: log((2 / 3) / 0.5), 1: log(0.0001 / 0.5), -1: log((1 / 3) / 0.0001)}
    actual = collect_by_key(evidence.weight_of_evidence(df, ["x"], []), "bin", "woe")
    assert {bin_id: woe for bin_id, (woe,) in actual.items()} == pytest.approx(expected)


def test_vintages_and_label_definitions(spark):
    dpd_by_loan = {"cured": (30, 0, 0), "mild": (29, 29, 29), "lost": (0, 60, 90)}
    rows = [
        (loan_id, JANUARY, mob, dpd)
        for loan_id, dpd_history in dpd_by_loan.items()
        for mob, dpd in zip((1, 2, 10), dpd_history)
    ]
    ledger_df = create_small_df(
        spark, rows * 2, "loan_id string, loan_start_date date, mob int, dpd int"
    )
    curves = collect_by_key(
        portfolio.vintage_curves(ledger_df), "mob", "n_loans", "n_bad", "n_ever_bad"
    )
    assert curves == {1: (3, 1, 1), 2: (3, 1, 2), 10: (3, 1, 2)}
    definitions = [
        LabelDefinition(*cutoffs) for cutoffs in ((30, 1), (60, 2), (61, 2), (1, 3))
    ]
    report = portfolio.compare_label_definitions(ledger_df, definitions)
    assert collect_by_key(
        report, "label_def", "n_loans", "n_bad", "n_mature_bad", "n_caught"
    ) == {
        "30dpd_1mob": (3, 1, 1, 0),
        "60dpd_2mob": (3, 1, 1, 1),
        "61dpd_2mob": (3, 0, 1, 0),
        "1dpd_3mob": (0, 0, 0, 0),
    }


def test_cleaning_audit(spark):
    ages = [None, "121", "n/a", "30_", "-30", "120"]
    attributes_df = make_source_df(
        spark,
        catalog.ATTRIBUTES,
        [{"age": age, "snapshot_date": "2024-01-01"} for age in ages],
    )
    empty_financials_df = make_source_df(spark, catalog.FINANCIALS, [])
    report = audit.audit_cleaning(
        {catalog.ATTRIBUTES: attributes_df, catalog.FINANCIALS: empty_financials_df}
    )
    assert report.collect() == [("age", JANUARY, 6, 1, 2, 2, 1)]


def test_gold_join_audits_report_dropped_rows_and_data_leakage(spark):
    def make_events_df(*rows):
        return create_small_df(
            spark,
            [(*row, 0)[:3] for row in rows],
            "customer_id string, snapshot_date date, mob int",
        )

    silver_tables = {
        catalog.ATTRIBUTES: make_events_df(
            *((customer_id, JANUARY) for customer_id in "aabcd")
        ),
        catalog.FINANCIALS: make_events_df(
            ("a", JANUARY), ("b", JANUARY), ("c", FEBRUARY)
        ),
        catalog.LEDGER: make_events_df(
            ("a", JULY, 6), ("b", JULY, 5), ("c", JULY, 6), ("a", JANUARY), ("b", MARCH)
        ),
        catalog.CLICKSTREAM: make_events_df(
            ("a", date(2023, 12, 1)), ("a", JANUARY), ("b", JANUARY), ("c", APRIL)
        ),
    }
    assert store_audit.application_funnel(silver_tables).collect() == [
        (JANUARY, 4, 2, 1, 0.25)
    ]
    assert store_audit.audit_click_leakage(silver_tables).collect() == [
        (JANUARY, 4, 2, 1, 0.25)
    ]
