"""Data mart layout: the locations of all tables, reports and models under one root."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskmart.operators.clicks import add_up_totals
from riskmart.operators.drift import latest_drift
from riskmart.operators.labels import combine_labels
from riskmart.operators.profiles import newest_profiles
from riskmart.session import new_scratch_path
from riskmart.sources import schemas
from riskmart.sources.batched import BatchedTable
from riskmart.sources.run_log import RunLog
from riskmart.sources.table import Table

GOLD_ROWS_PER_FILE = 50_000


def validate_model_name(model_name: str) -> str:
    """Return the model name, or raise ``ValueError`` if it is not a safe directory name."""
    if not re.fullmatch(r"\w[\w.-]*", model_name):
        raise ValueError(
            f"a model name may hold letters, digits, '_', '.' and '-', got {model_name!r}"
        )
    return model_name


@dataclass(frozen=True)
class Mart:
    """Access to all job outputs, stored under ``root`` on a file system shared by the cluster."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Mart:
        """Create an empty mart in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def table(self, name: str, schema: StructType, **options) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, **options)

    def batched(self, name: str, schema: StructType, **options) -> BatchedTable:
        return BatchedTable(self.spark, f"{self.root}/{name}", schema, **options)

    def bronze(self, dataset: str) -> Table:
        """Return the dataset's raw table, partitioned by month."""
        return self.table(f"bronze/{dataset}", schemas.BRONZE[dataset])

    def rejects(self, dataset: str) -> Table:
        """Return the table of malformed CSV lines, partitioned by source file."""
        return self.table(
            f"rejects/{dataset}", schemas.REJECTS, partitions=("file_hash",)
        )

    def line_counts(self, dataset: str) -> Table:
        """Return the table of record counts by ingestion outcome for the dataset's latest CSV extract."""
        return self.table(
            f"reports/line_counts/{dataset}", schemas.LINE_COUNTS, partitions=()
        )

    def silver(self, dataset: str) -> Table:
        """Return the dataset's typed and cleaned table, partitioned by month."""
        return self.table(f"silver/{dataset}", schemas.SILVER[dataset])

    @property
    def feature_store(self) -> Table:
        return self.table(
            "gold/feature_store",
            schemas.FEATURE_STORE,
            max_rows_per_file=GOLD_ROWS_PER_FILE,
        )

    @property
    def label_store(self) -> Table:
        return self.table("gold/label_store", schemas.LABEL_STORE)

    @property
    def combined_store(self) -> Table:
        return self.table(
            "gold/combined_store",
            schemas.COMBINED_STORE,
            max_rows_per_file=GOLD_ROWS_PER_FILE,
        )

    @property
    def loan_labels(self) -> Table:
        """One label per loan and month, updated from redelivered extracts."""
        return self.table("gold/loan_labels", schemas.LOAN_LABELS)

    @property
    def streamed_labels(self) -> BatchedTable:
        """One label per loan and month, updated by a streaming query."""
        return self.batched(
            "gold/streamed_labels", schemas.LOAN_LABELS, combine=combine_labels
        )

    @property
    def customer_profiles(self) -> BatchedTable:
        return self.batched(
            "gold/customer_profiles", schemas.CUSTOMER_PROFILES, combine=newest_profiles
        )

    @property
    def click_totals(self) -> BatchedTable:
        """Pre-loan clickstream averages per borrower, with running totals for incremental updates."""
        return self.batched(
            "gold/click_totals", schemas.CLICK_TOTALS, combine=add_up_totals
        )

    @property
    def predictions(self) -> Table:
        partitions = ("model_name", "data_type", "snapshot_date")
        return self.table(
            "gold/predictions", schemas.PREDICTIONS, partitions=partitions
        )

    def backtest_scores(self, run_date: date) -> Table:
        """Return the table of all stored models' predictions for the backtest on ``run_date``."""
        partitions = ("model_name", "snapshot_date")
        return self.table(
            f"gold/backtest_scores/{run_date}", schemas.SCORES, partitions=partitions
        )

    @property
    def application_parts(self) -> BatchedTable:
        """Streamed attribute and financial records, buffered for joining with later batches."""
        return self.batched(
            "silver/application_parts",
            schemas.APPLICATION_PARTS,
            partition="snapshot_date",
        )

    @property
    def applications(self) -> Table:
        return self.table(
            "gold/applications", schemas.APPLICATIONS, partitions=("batch_id",)
        )

    def streamed_scores(self, model_name: str) -> Table:
        """Return a model's streaming predictions table. Each stream requires its own table."""
        return self.table(
            f"gold/streamed_scores/{validate_model_name(model_name)}", schemas.SCORES
        )

    @property
    def score_drift(self) -> BatchedTable:
        return self.batched(
            "reports/score_drift", schemas.SCORE_DRIFT, combine=latest_drift
        )

    def monitoring_set(self, model_date: date, name: str) -> Table:
        """Return the ``reference`` or ``production`` monitoring table for a model date."""
        return self.table(
            f"gold/monitoring_sets/{model_date}/{name}",
            schemas.MONITORING_SET,
            partitions=(),
        )

    def treatments(self, model_date: date) -> Table:
        """Return the table of preprocessing parameters fitted for a model date."""
        return self.table(
            f"models/treatments/{model_date}", schemas.TREATMENTS, partitions=()
        )

    def caps_and_logs(self, name: str) -> Table:
        """Return the table of caps and log shifts fitted for arbitrary columns and saved under ``name``."""
        return self.table(
            f"models/caps_and_logs/{validate_model_name(name)}",
            schemas.CAP_AND_LOG_PARAMETERS,
            partitions=(),
        )

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, f"{self.root}/run_log")

    def store_report(
        self, name: str, run_date: date, df: DataFrame, compact: bool = True
    ) -> DataFrame:
        """Overwrite the report's ``run_date`` partition and return the stored rows.

        The output is rebalanced to avoid small files. Disable ``compact`` for reports that grow with the input.
        """
        path = f"{self.root}/reports/{name}/run_date={run_date}"
        (df.hint("rebalance") if compact else df).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def report_history(self, name: str) -> DataFrame:
        """Read all stored runs of a report, including the ``run_date`` column."""
        return self.spark.read.parquet(f"{self.root}/reports/{name}")
