"""Audits of the raw extracts and of the joins between them, and delinquency reports on the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart import catalog
from riskmart.operators import audit, loan_types, portfolio, store_audit
from riskmart.periods import as_date
from riskmart.queries.inputs import (
    DateLike,
    read_source,
    read_raw_extracts,
    read_silver_table,
    read_silver_tables,
)

# Loans that started before this date have reached their last installment by the end of the data.
COMPLETED_BEFORE = "2024-01-01"


def source_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract's size, customer count, date range and rows missed by the monthly loads."""
    return audit.audit_extracts(read_raw_extracts(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows and conflicting keys in each extract."""
    return audit.audit_duplicates(read_raw_extracts(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values discarded or repaired by the cleaning rules, per numeric column and month."""
    return audit.audit_cleaning(
        read_raw_extracts(spark, data_dir, audit.CLEANING_RULES)
    )


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts per extract."""
    return audit.estimate_customers(read_raw_extracts(spark, data_dir))


def loan_type_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loan types in each month's credit files and whether each has a flag column."""
    return loan_types.summarize_loan_types(
        read_source(spark, data_dir, catalog.FINANCIALS)
    )


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's applications that join to a credit file and a label, and so are usable for training."""
    return store_audit.application_funnel(read_silver_tables(spark, data_dir))


def click_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's applications whose clickstream averages leak future activity."""
    return store_audit.audit_click_leakage(read_silver_tables(spark, data_dir))


def bad_rate_by_mob(
    spark: SparkSession, data_dir: str, started_before: DateLike = COMPLETED_BEFORE
) -> DataFrame:
    """Compute the share of ledger rows 30 or more days past due at each month on book."""
    return portfolio.bad_rate_curve(
        read_silver_table(spark, data_dir, catalog.LEDGER), as_date(started_before)
    )


def matured_bad_loans(
    spark: SparkSession, data_dir: str, started_before: DateLike = COMPLETED_BEFORE
) -> DataFrame:
    """Return each completed loan's days past due and default flag at its tenth installment."""
    return portfolio.loans_at_maturity(
        read_silver_table(spark, data_dir, catalog.LEDGER), as_date(started_before)
    )


def vintage_bad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current and ever-bad delinquency curves by vintage (loan start month)."""
    return portfolio.vintage_curves(read_silver_table(spark, data_dir, catalog.LEDGER))


def label_definition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate default definitions by bad rate and by how many bad-at-maturity loans they capture."""
    return portfolio.compare_label_definitions(
        read_silver_table(spark, data_dir, catalog.LEDGER)
    )


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of loans that transition between missed-installment counts from month to month."""
    return portfolio.roll_rates(read_silver_table(spark, data_dir, catalog.LEDGER))
