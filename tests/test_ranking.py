"""Compare distributed ranking against NumPy, including skewed values and groups that span range partitions."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from riskmart.operators import quantiles
from riskmart.operators.audit import estimate_customers
from riskmart.operators.frames import create_small_df
from riskmart.operators.ranking import assign_random_positions, add_running_totals
from riskmart.operators.splits import split_at_random
from riskmart.periods import ModelCalendar

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("sketch_steps", [3, 40, quantiles.SKETCH_STEPS])
def test_quantiles_are_exact_at_any_sketch_resolution(spark, monkeypatch, sketch_steps):
    monkeypatch.setattr(quantiles, "SKETCH_STEPS", sketch_steps)
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.lognormal(size=30_000).tolist(),
        "sorted": np.arange(5000.0).tolist(),
        "hot": [1.0] * 900 + rng.normal(size=100).tolist(),
        "steps": rng.integers(4, size=1000).astype(float).tolist(),
        "zeros": [0.0, -0.0] * 5 + [1.0],
        None: [2.0, -1.0],
        **{f"{size} values": rng.normal(size=size).tolist() for size in range(1, 12)},
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    levels = {
        "least": 0.0,
        "tail": 0.005,
        "quartile": 0.25,
        "median": 0.5,
        "top": 0.99,
        "greatest": 1.0,
    }
    result_df = quantiles.exact_quantiles(
        create_small_df(spark, rows, "name string, value double"), ["name"], levels
    )
    assert {name: actual for name, *actual in result_df.collect()} == {
        name: pytest.approx(
            np.quantile(values, list(levels.values())).tolist(), rel=1e-12
        )
        for name, values in groups.items()
    }


def test_ranks_only_values_near_quantile(spark):
    values_df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "0 AS slot", "randn(1) AS value"
    )
    assert (
        quantiles.rank_near_positions(
            values_df, ["slot"], [quantiles.quantile_position(0.5)]
        ).count()
        < 200_000 * 0.005
    )


def test_running_totals_span_partitions_and_keep_null_group(spark):
    sizes = {"long": 500, "single": 1, None: 40}
    counts_df = create_small_df(
        spark,
        [(name, n) for name in sizes for n in range(sizes[name])],
        "name string, n bigint",
    )
    assert Counter(
        map(tuple, add_running_totals(counts_df, ["name"], "n", ["n"]).collect())
    ) == Counter(
        (name, n, sum(range(n)), sum(range(size)))
        for name, size in sizes.items()
        for n in range(size)
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark):
    ids_df = spark.range(0, 60_000, numPartitions=6)
    df = ids_df.selectExpr(
        "IF(id % 3 = 0, 7D, exp(randn(1))) AS x", "double(NULL) AS empty"
    )
    values = np.array([row.x for row in df.collect()])
    estimates = quantiles.approximate_quantiles(df, ["x", "empty"]).collect()
    assert [(row.feature, row.per_mille) for row in estimates] == [
        ("x", level) for level in quantiles.CAP_PER_MILLES
    ]
    for row in estimates:
        assert (
            (values < row.estimate).mean() - 0.001
            <= row.per_mille / 1000
            <= (values <= row.estimate).mean() + 0.001
        )


def test_random_positions_are_independent_of_partitioning(spark):
    df = create_small_df(
        spark, [(i % 2, min(i, 200)) for i in range(300)], "label int, key int"
    )
    baseline_df, n_rows = assign_random_positions(df, seed=3, strata=["label"])
    repartitioned_df, _ = assign_random_positions(
        df.repartition(5, "key"), seed=3, strata=["label"]
    )
    sorted_rows = baseline_df.orderBy("position").collect()
    assert (
        [row.position for row in sorted_rows] == list(range(n_rows)) == list(range(300))
    )
    assert [row.label for row in sorted_rows] == [0] * 150 + [1] * 150
    assert repartitioned_df.orderBy("position").collect() == sorted_rows


def test_random_split_is_stratified_with_duplicate_rows(spark):
    may = date(2023, 5, 1)
    june = date(2023, 6, 1)
    oot = date(2024, 4, 1)
    records = [
        (f"c{i}", may if i < 1000 else june, int(i % 4 == 0)) for i in range(2000)
    ]
    records += [("copied", date(2023, 7, 1), 1)] * 1000 + [
        ("late", oot, 0),
        ("outside", date(2024, 6, 1), 0),
    ]
    df = create_small_df(
        spark, records, "customer_id string, snapshot_date date, label int"
    )
    split_rows = split_at_random(df, ModelCalendar.at("2024-06-01")).collect()
    assert Counter(tuple(row)[:3] for row in split_rows) == Counter(records[:-1])
    assert Counter((row.label, row.split) for row in split_rows) == {
        (0, "train"): 1200,
        (0, "test"): 300,
        (1, "train"): 1200,
        (1, "test"): 300,
        (0, "oot"): 1,
    }
    assert (
        160
        < sum(row.split == "test" for row in split_rows if row.snapshot_date == may)
        < 240
    )


def test_customer_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(90_000).selectExpr(
        "string(id % 50000) AS customer_id",
        "add_months(DATE '2024-01-01', int(id DIV 45000)) AS snapshot_date",
    )
    df = df.union(
        spark.sql("VALUES (NULL, DATE '2023-11-01'), ('', DATE '2023-12-01')")
    )

    def collect_estimates(extract_df):
        return [
            row[3:]
            for row in estimate_customers({"clickstream": extract_df})
            .orderBy("snapshot_date")
            .collect()
        ]

    estimates = collect_estimates(df)
    assert estimates[:2] == [(0, 0), (1, 1)]
    assert estimates[2:] == [
        pytest.approx((45_000, 45_001), rel=0.03),
        pytest.approx((45_000, 50_001), rel=0.03),
    ]
    assert collect_estimates(df.union(df).repartition(3)) == estimates
