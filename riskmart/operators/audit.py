"""Data quality audits for source extracts, cleaning results and the tables in each layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskmart import catalog
from riskmart.functions import cleaning
from riskmart.functions.parsing import parse_number
from riskmart.operators.frames import create_small_df, union_by_name, union_with_source
from riskmart.operators.silver import filter_monthly_snapshots, parse_snapshot_date

NATURAL_KEYS = {
    **dict.fromkeys(catalog.EXTRACTS, ("customer_id", "snapshot_date")),
    catalog.LEDGER: ("loan_id", "installment_num"),
}
CLEANING_RULES = {
    catalog.ATTRIBUTES: cleaning.ATTRIBUTE_RULES,
    catalog.FINANCIALS: cleaning.FINANCIAL_RULES,
}


def _total(column: Column | str, condition: Column | None = None) -> Column:
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if condition is None else F.when(condition, column)), F.lit(0)
    )


def audit_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each extract, even if empty: size, customer count, date range, and rows skipped by monthly loads."""
    day = F.col("day")
    is_month_start = F.dayofmonth(day) == 1
    combined = union_with_source(
        {
            name: raw.select("customer_id", parse_snapshot_date(raw).alias("day"))
            for name, raw in extracts.items()
        }
    )
    per_day = combined.groupBy("dataset", "day").count()
    per_customer = combined.groupBy("dataset", "customer_id").count()
    date_stats = per_day.groupBy("dataset").agg(
        F.sum("count").alias("n_rows"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count_if(is_month_start).cast("int").alias("n_months"),
        _total("count", day.isNull()).alias("n_undated"),
        _total("count", ~is_month_start).alias("n_mid_month"),
    )
    customer_stats = per_customer.groupBy("dataset").agg(
        F.count("customer_id").alias("n_customers"),
        _total("count", F.isnull("customer_id")).alias("n_null_customer"),
    )
    column_counts = [(name, len(raw.columns)) for name, raw in extracts.items()]
    date_metrics = date_stats.drop("dataset", "n_rows").columns
    return (
        create_small_df(
            combined.sparkSession, column_counts, "dataset string, n_columns int"
        )
        .join(date_stats, "dataset", "left")
        .join(customer_stats, "dataset", "left")
        .fillna(0)
        .select(
            "dataset",
            "n_rows",
            "n_columns",
            "n_customers",
            "n_null_customer",
            *date_metrics,
        )
    )


def audit_duplicates(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count exact duplicate rows and duplicate natural keys per extract. Both cause fan-out in the gold stores."""

    def count_duplicates(dataset: str, extract: DataFrame) -> DataFrame:
        entity_key, period_key = NATURAL_KEYS[dataset]
        variants = extract.groupBy(extract.columns).count()
        key_counts = variants.groupBy(entity_key, period_key).agg(
            F.sum("count").alias("n_rows"), F.count("*").alias("n_variants")
        )
        has_full_key = F.isnotnull(entity_key) & F.isnotnull(period_key)
        return key_counts.agg(
            _total("n_rows").alias("n_rows"),
            _total(F.col("n_rows") - F.col("n_variants")).alias("n_duplicate_rows"),
            F.count_if(has_full_key & (F.col("n_rows") > 1)).alias("n_repeated_keys"),
            F.count_if(has_full_key & (F.col("n_variants") > 1)).alias(
                "n_conflicting_keys"
            ),
            F.coalesce(F.max(F.when(has_full_key, F.col("n_rows"))), F.lit(0)).alias(
                "max_rows_per_key"
            ),
        )

    return union_with_source(
        {
            dataset: count_duplicates(dataset, extract)
            for dataset, extract in extracts.items()
        }
    )


def audit_cleaning(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the missing, discarded, repaired and kept values per numeric column and month."""
    outcomes = ("missing", "discarded", "repaired", "kept")

    def classify_value(name: str, rule: cleaning.NumericCleaningRule) -> Column:
        raw = F.col(name)
        cleaned = F.col(f"cleaned_{name}")
        unchanged = cleaned == parse_number(raw, rule.kind)
        outcome = (
            F.when(raw.isNull(), "missing")
            .when(cleaned.isNull(), "discarded")
            .when(unchanged, "kept")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            outcome.otherwise("repaired").alias("outcome"),
        )

    classified = union_by_name(
        filter_monthly_snapshots(extracts[dataset])
        .withColumns(
            {f"cleaned_{name}": rule.apply(F.col(name)) for name, rule in rules.items()}
        )
        .select(
            "snapshot_date",
            F.inline(
                F.array(*(classify_value(name, rule) for name, rule in rules.items()))
            ),
        )
        for dataset, rules in CLEANING_RULES.items()
    )
    return classified.groupBy("column_name", "snapshot_date").agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(F.col("outcome") == kind).alias(f"n_{kind}") for kind in outcomes),
    )


def audit_bronze(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per dataset and month for source reconciliation: rows, customers, values, characters."""

    def compute_row_metrics(df: DataFrame) -> DataFrame:
        string_columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        non_empty_checks = (
            f"{name} <> ''" if name in string_columns else f"{name} IS NOT NULL"
            for name in df.columns
        )
        return df.selectExpr(
            "snapshot_date",
            "nullif(customer_id, '') AS customer_id",
            f"{' + '.join(f'IF({condition}, 1, 0)' for condition in non_empty_checks)} AS n_values",
            f"{' + '.join(f'coalesce(length({name}), 0L)' for name in string_columns)} AS n_chars",
        )

    row_metrics = union_with_source(
        {dataset: compute_row_metrics(df) for dataset, df in bronze.items()}
    )
    return row_metrics.groupBy("dataset", "snapshot_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("n_values").alias("n_values"),
        F.sum("n_chars").alias("n_chars"),
    )


def audit_layers(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Count rows, customers and, for labelled tables, defaults per ``(layer, dataset)``, including empty tables."""
    combined = union_by_name(
        table.select(
            F.lit(layer).alias("layer"),
            F.lit(dataset).alias("dataset"),
            "customer_id",
            (F.col("label") if "label" in table.columns else F.lit(0)).alias("label"),
        )
        for (layer, dataset), table in tables.items()
    )
    counts = combined.groupBy("layer", "dataset").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("label").alias("n_bad"),
    )
    table_metadata = [
        (*name, "label" in table.columns) for name, table in tables.items()
    ]
    return (
        create_small_df(
            combined.sparkSession,
            table_metadata,
            "layer string, dataset string, labelled boolean",
        )
        .join(counts, ["layer", "dataset"], "left")
        .fillna(0)
        .select(
            "layer",
            "dataset",
            "n_rows",
            "n_customers",
            F.when(F.col("labelled"), F.col("n_bad")).alias("n_bad"),
        )
    )


def estimate_customers(
    extracts: Mapping[str, DataFrame], precision: int = 14
) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per dataset in one scan, without shuffling ids.

    A theta sketch keeps the ``2 ** precision`` smallest hashes. It is exact up to that many
    customers; beyond that, the standard error is 0.8% at the default precision.
    """
    # Hash the id first because sketches ignore empty strings, which are valid customer ids.
    customer_hash = F.when(F.isnotnull("customer_id"), F.xxhash64("customer_id")).alias(
        "customer"
    )
    combined = union_with_source(
        {
            name: filter_monthly_snapshots(raw).select("snapshot_date", customer_hash)
            for name, raw in extracts.items()
        }
    )
    monthly_sketches = combined.groupBy("dataset", "snapshot_date").agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg("customer", precision).alias("sketch"),
    )
    cumulative_window = Window.partitionBy("dataset").orderBy("snapshot_date")
    # A union trims a sketch to its nominal size, making the estimate independent of row order.
    return monthly_sketches.select(
        "dataset",
        "snapshot_date",
        "n_rows",
        F.theta_sketch_estimate(F.theta_union("sketch", "sketch", precision)).alias(
            "approx_customers"
        ),
        F.theta_sketch_estimate(
            F.theta_union_agg("sketch", precision).over(cumulative_window)
        ).alias("approx_customers_to_date"),
    )
