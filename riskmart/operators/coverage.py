"""Monthly data coverage of the bronze and silver layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart import catalog
from riskmart.operators.frames import create_small_df, union_with_source
from riskmart.periods import add_months

_REPORT_SCHEMA = (
    "layer string, dataset string, months_present int, coverage_pct double, missing_months string, "
    "layer_missing_months int, layer_completeness_pct double, valid_pairs int, ready boolean"
)


def count_rows_per_month(
    tables: Mapping[str, DataFrame], months: Sequence[date]
) -> DataFrame:
    """Count rows per ``dataset`` and non-empty month. For tables partitioned by month, only file footers are read."""
    dates_df = union_with_source(
        {name: df.select("snapshot_date") for name, df in tables.items()}
    )
    return (
        dates_df.filter(F.col("snapshot_date").isin(list(months)))
        .groupBy("dataset", "snapshot_date")
        .count()
    )


def coverage(
    layers: Mapping[str, Mapping[str, DataFrame]],
    months: Sequence[date],
    label_horizon: int,
    required_pct: float,
) -> DataFrame:
    """Report coverage of ``months`` per layer and dataset, and whether the gold stores are ready to build.

    They are ready when every layer is at least ``required_pct`` complete and silver has a month with both
    attributes and financials, plus ledger data ``label_horizon`` months later.
    """
    counts_df = union_with_source(
        {
            layer: count_rows_per_month(tables, months)
            for layer, tables in layers.items()
        },
        "layer",
    )
    months_by_layer = {
        layer: {dataset: set() for dataset in tables}
        for layer, tables in layers.items()
    }
    for layer, dataset, month, _ in counts_df.collect():
        months_by_layer[layer][dataset].add(month)

    silver_months = months_by_layer["silver"]
    application_months = (
        silver_months[catalog.ATTRIBUTES] & silver_months[catalog.FINANCIALS]
    )
    valid_pairs = sum(
        add_months(month, label_horizon) in silver_months[catalog.LEDGER]
        for month in application_months
    )
    completeness_pct = {
        layer: 100
        * sum(map(len, months_by_dataset.values()))
        / (len(months) * len(months_by_dataset))
        for layer, months_by_dataset in months_by_layer.items()
    }
    is_ready = valid_pairs > 0 and min(completeness_pct.values()) >= required_pct
    report_rows = [
        (
            layer,
            dataset,
            len(months_present),
            100 * len(months_present) / len(months),
            ",".join(
                month.isoformat() for month in months if month not in months_present
            ),
            len(set(months).difference(*months_by_dataset.values())),
            completeness_pct[layer],
            valid_pairs,
            is_ready,
        )
        for layer, months_by_dataset in months_by_layer.items()
        for dataset, months_present in months_by_dataset.items()
    ]
    return create_small_df(counts_df.sparkSession, report_rows, _REPORT_SCHEMA)
