"""Queries that build the silver tables and gold stores from the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart import catalog
from riskmart.operators import clicks, features, labels
from riskmart.operators.features import DATASET_END, StoreSettings
from riskmart.operators.labels import LabelDefinition
from riskmart.operators.loan_types import count_flag_values
from riskmart.operators.silver import filter_monthly_snapshots
from riskmart.periods import as_date
from riskmart.plans import gold, loading
from riskmart.plans.loan_columns import read_loan_columns, write_loan_columns
from riskmart.queries.inputs import (
    RUN_DATE,
    DateLike,
    read_source,
    read_raw_extracts,
    collapse_flags,
    read_silver_table,
    read_silver_tables,
)
from riskmart.session import new_scratch_path
from riskmart.sources.mart import Mart


def _materialize_silver(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    mart = Mart.scratch(spark)
    loading.store_silver(mart, read_raw_extracts(spark, data_dir, [dataset]))
    return mart.silver(dataset).read()


def silver_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed loan ledger with months on book, missed installments and days past due, partitioned by month."""
    return _materialize_silver(spark, data_dir, catalog.LEDGER)


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the applicant table with cleaned name, age and SSN plus occupation flags, partitioned by month."""
    return _materialize_silver(spark, data_dir, catalog.ATTRIBUTES)


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the financials table with cleaned numerics plus category and loan-type flags, partitioned by month."""
    return _materialize_silver(spark, data_dir, catalog.FINANCIALS)


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly clickstream table, partitioned by month."""
    return _materialize_silver(spark, data_dir, catalog.CLICKSTREAM)


def financial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive disposable income, debt-to-income, loan count and credit buckets for each financial record."""
    features_df = features.with_financial_features(
        read_silver_table(spark, data_dir, catalog.FINANCIALS)
    )
    feature_columns = (
        "disposable_income",
        "dti",
        "num_active_loans",
        *catalog.BUCKET_FLAGS,
    )
    return features_df.select(*features.CUSTOMER_MONTH, *feature_columns)


def preloan_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each borrower's clickstream metrics over the months before loan origination."""
    ledger = read_silver_table(spark, data_dir, catalog.LEDGER)
    return clicks.preloan_features(
        read_silver_table(spark, data_dir, catalog.CLICKSTREAM), ledger
    )


def point_in_time_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average clickstream metrics using only the data available before each application."""
    applications = filter_monthly_snapshots(
        read_source(spark, data_dir, catalog.ATTRIBUTES)
    )
    return clicks.point_in_time_features(
        read_silver_table(spark, data_dir, catalog.CLICKSTREAM), applications
    )


def valid_feature_months(
    spark: SparkSession, data_dir: str, run_date: DateLike = "2024-09-01"
) -> DataFrame:
    """Return each application month with its status: valid, or the reason it cannot be labelled."""
    snapshots = {
        dataset: filter_monthly_snapshots(extract)
        for dataset, extract in read_raw_extracts(spark, data_dir).items()
    }
    return features.feature_month_status(snapshots, as_date(run_date))


def label_store(
    spark: SparkSession, data_dir: str, dpd_cutoff: int = 30, mob_cutoff: int = 6
) -> DataFrame:
    """Build the label store, defining loan default as ``dpd_cutoff`` days past due at ``mob_cutoff`` months on book."""
    table = Mart.scratch(spark).label_store
    ledger = read_silver_table(spark, data_dir, catalog.LEDGER)
    table.overwrite(labels.row_labels(ledger, LabelDefinition(dpd_cutoff, mob_cutoff)))
    return table.read()


def feature_store(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = RUN_DATE,
    dataset_end: DateLike = DATASET_END,
) -> DataFrame:
    """Build the feature store for applications in months that can be labelled."""
    table = Mart.scratch(spark).feature_store
    settings = StoreSettings(dataset_end=as_date(dataset_end))
    table.overwrite(
        gold.valid_feature_rows(read_silver_tables(spark, data_dir), run_date, settings)
    )
    return collapse_flags(table.read())


def combined_store(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = RUN_DATE,
    dataset_end: DateLike = DATASET_END,
) -> DataFrame:
    """Build the training table by joining feature rows to the default label observed six months later."""
    table = Mart.scratch(spark).combined_store
    settings = StoreSettings(dataset_end=as_date(dataset_end))
    table.overwrite(
        gold.valid_labelled_rows(
            read_silver_tables(spark, data_dir), run_date, settings
        )
    )
    return collapse_flags(table.read())


def ledger_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the resent months in the silver ledger and return its monthly totals."""
    mart = Mart.scratch(spark)
    loading.store_silver(mart, read_raw_extracts(spark, data_dir, [catalog.LEDGER]))
    return loading.reload_ledger(mart, read_source(spark, data_dir, "ledger_resend"))


def label_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored loan labels from a ledger resend and return the inserts, updates and deletes."""
    mart = Mart.scratch(spark)
    mart.loan_labels.overwrite(
        labels.loan_labels(read_silver_table(spark, data_dir, catalog.LEDGER))
    )
    return gold.refresh_labels(mart, read_source(spark, data_dir, "ledger_resend"))


def monthly_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge months with different schemas, then count ones, zeros and nulls per month and loan-type column."""
    path = new_scratch_path(spark)
    write_loan_columns(read_source(spark, data_dir, catalog.FINANCIALS), path)
    merged_df = read_loan_columns(spark, path)
    return count_flag_values(
        merged_df, merged_df.drop(*features.CUSTOMER_MONTH).columns
    )
