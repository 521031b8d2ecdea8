"""Compare reference and current features or scores, computing each metric once for all reports and tests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from riskmart import catalog
from riskmart.operators import drift, statistics
from riskmart.operators.cells import melt, with_slot_names, slot_isin
from riskmart.operators.drift import CURRENT, REFERENCE
from riskmart.operators.frames import (
    materialize_in_memory,
    materialize_by_size,
    create_small_df,
)
from riskmart.operators.quantiles import (
    quantile_position,
    quantile,
    rank_near_positions,
    sketch,
)
from riskmart.operators.ranking import add_running_totals
from riskmart.session import materialize, run_once, parallel_map, run_in_parallel

SUMMARY_QUANTILES = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
_DATASET_SLOT_KEYS = ["is_current", "slot"]
_MODEL = ["model_name"]
_MODEL_SET = ["model_name", "is_current"]


class MetricPair(NamedTuple):
    """A metric's values for the reference and current datasets."""

    reference: Any
    current: Any

    def map(self, measure: Callable[[Any], Any]) -> MetricPair:
        return MetricPair(*map(measure, self))

    def over(self, totals: MetricPair) -> MetricPair:
        """Return the metric as a fraction of ``totals``, with ``None`` where the total is 0."""
        return MetricPair(
            *(value / total if total else None for value, total in zip(self, totals))
        )


def _thread_safe_cached_property(measure: Callable[[Any], Any]) -> property:
    """Create a cached property whose Spark job runs only once, even under concurrent access."""

    @wraps(measure)
    def wrapper(self):
        return self._measures.setdefault(measure, run_once(lambda: measure(self)))()

    return property(wrapper)


def _get_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, DataType]:
    return {field.name: field.dataType for field in df.schema if field.name in columns}


class DatasetComparison:
    """Statistics for the monitored columns that are numeric in both the reference and current datasets.

    Each metric is a lazily computed distributed aggregation. Only a few values per column are retained,
    regardless of dataset size. Computing all metrics takes four scans: moments, value counts,
    duplicate rows and duplicate column verification.
    Set ``thorough`` when all metrics are needed: the first scan then also builds the quantile sketches, and
    histograms reuse the value counts. Otherwise each runs its own scan, which is cheaper in isolation.
    """

    def __init__(
        self,
        reference: DataFrame,
        current: DataFrame,
        monitored_columns: Sequence[str] = catalog.MONITORED_COLUMNS,
        categorical_columns: Sequence[str] = drift.CATEGORICAL,
        thorough: bool = False,
    ):
        self.thorough = thorough
        self.spark = reference.sparkSession
        self.sets = MetricPair(reference, current)
        self.types = self.sets.map(lambda df: _get_column_types(df, monitored_columns))
        self.columns = [
            name
            for name in monitored_columns
            if all(isinstance(types.get(name), NumericType) for types in self.types)
        ]
        self.categorical = [
            name for name in self.columns if name in categorical_columns
        ]
        self._rows = drift.union_reference_and_current(
            *self.sets.map(lambda df: df.selectExpr("snapshot_date", *self.columns))
        )
        self._cells = melt(self._rows, self.columns, ["is_current"])
        self._is_categorical = slot_isin(self.columns, self.categorical)
        self._measures: dict[Callable, Callable] = {}

    def prepare(self, *metric_names: str) -> None:
        """Precompute the named metrics in parallel rather than sequentially on first access."""
        parallel_map(self.spark, lambda measure: getattr(self, measure), metric_names)

    def _named(self, summary_df: DataFrame) -> DataFrame:
        return with_slot_names(summary_df, self.columns, "column_name")

    def _per_set(
        self, summary_df: DataFrame, metric_name: str, absent: Any = 0
    ) -> MetricPair:
        values = {row.is_current: row[metric_name] for row in summary_df.collect()}
        return MetricPair(values.get(False, absent), values.get(True, absent))

    def _per_column(
        self, summary_df: DataFrame, metric_name: str | None = None, absent: Any = None
    ) -> dict[str, MetricPair]:
        values = {
            (row.is_current, row.slot): row[metric_name] if metric_name else row
            for row in summary_df.collect()
        }
        return {
            column: MetricPair(
                values.get((False, slot), absent), values.get((True, slot), absent)
            )
            for slot, column in enumerate(self.columns)
        }

    def _sum_over_columns(self, measure: Callable[[Row], int]) -> MetricPair:
        return MetricPair(
            *(
                sum(measure(row) for row in rows if row)
                for rows in zip(*self.moments.values())
            )
        )

    @_thread_safe_cached_property
    def _first_scan(self) -> DataFrame:
        """Single-pass statistics per column, with the row-level metrics repeated for each column."""
        row_exprs = {
            "has_null": statistics.has_null(self.columns),
            "row_hash": statistics.row_hash(self.columns),
        }
        row_exprs["label"] = (
            F.col("label") if "label" in self.columns else F.lit(None).cast("int")
        )
        melted_df = melt(
            self._rows.withColumns(row_exprs),
            self.columns,
            ["is_current", "snapshot_date", *row_exprs],
        )
        stats_df = melted_df.groupBy(*_DATASET_SLOT_KEYS).agg(
            *statistics.moments(),
            statistics.label_correlation().alias("correlation"),
            statistics.fingerprint().alias("fingerprint"),
            F.expr("count_if(label = 0) AS n_good"),
            F.expr("count_if(label = 1) AS n_bad"),
            F.count_if("has_null").alias("n_rows_with_missing"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            *(sketch() if self.thorough else ()),
        )
        return materialize_in_memory(stats_df)

    @property
    def _moments(self) -> DataFrame:
        return self._first_scan.drop("marks")

    @property
    def _whole_rows(self) -> DataFrame:
        return self._moments.filter("slot = 0")

    @_thread_safe_cached_property
    def _counts(self) -> DataFrame:
        """The count ``n`` of each distinct value. Null is included with a count of 0."""
        return materialize(
            self._cells.groupBy(*_DATASET_SLOT_KEYS, "value").agg(
                F.count("value").alias("n")
            )
        )

    @_thread_safe_cached_property
    def _ranges(self) -> DataFrame:
        return materialize_in_memory(
            drift.compute_shared_ranges(
                self._moments, ["slot"], self._is_categorical
            ).filter("in_both_sets")
        )

    @_thread_safe_cached_property
    def _bins(self) -> DataFrame:
        values_df, weight = (self._counts, "n") if self.thorough else (self._cells, "1")
        return materialize_by_size(
            drift.histogram(values_df, self._ranges, ["slot"], weight)
        )

    @_thread_safe_cached_property
    def _frequencies(self) -> DataFrame:
        frequency_aggs = F.count("value").alias("n_distinct"), F.max("n").alias(
            "n_most_common"
        )
        return materialize_in_memory(
            self._counts.groupBy(*_DATASET_SLOT_KEYS).agg(*frequency_aggs)
        )

    @_thread_safe_cached_property
    def moments(self) -> dict[str, MetricPair]:
        """The :func:`riskmart.operators.statistics.moments` rows per column; ``None`` for an empty dataset."""
        return self._per_column(self._moments)

    @property
    def n_rows(self) -> MetricPair:
        return self.moments[self.columns[0]].map(
            lambda row: row.n_values + row.n_missing if row else 0
        )

    @property
    def has_rows(self) -> bool:
        """Whether both datasets are non-empty, which any comparison requires."""
        return all(self.n_rows)

    @property
    def n_missing_cells(self) -> MetricPair:
        return self._sum_over_columns(lambda row: row.n_missing)

    @property
    def missing_cell_share(self) -> MetricPair:
        return self.n_missing_cells.over(
            self.n_rows.map(lambda n_rows: n_rows * len(self.columns))
        )

    @property
    def n_constant_columns(self) -> MetricPair:
        return self._sum_over_columns(lambda row: row.min_value == row.max_value)

    @property
    def n_rows_with_missing(self) -> MetricPair:
        return self._per_set(self._whole_rows, "n_rows_with_missing")

    @property
    def n_most_common(self) -> dict[str, MetricPair]:
        """The count of each column's most frequent non-null value."""
        return self._per_column(self._frequencies, "n_most_common", absent=0)

    @_thread_safe_cached_property
    def n_duplicate_rows(self) -> MetricPair:
        counts_df = statistics.count_duplicate_rows(
            self._rows, self.columns, "is_current"
        )
        return self._per_set(counts_df, "n_duplicate_rows")

    @_thread_safe_cached_property
    def n_duplicate_columns(self) -> MetricPair:
        duplicate_pairs_df = statistics.duplicate_columns(
            self._rows, self.columns, "is_current", self._moments
        )
        return self._per_set(duplicate_pairs_df.groupBy("is_current").count(), "count")

    @_thread_safe_cached_property
    def label_correlations(self) -> dict[str, MetricPair]:
        return self._per_column(self._moments, "correlation")

    @_thread_safe_cached_property
    def n_unexpected(self) -> dict[str, int]:
        """The per-column count of current values outside the reference range or, if categorical, not in the reference."""
        unseen_count = F.when(F.col("n_reference") == 0, F.col("n_current")).otherwise(
            0
        )
        unexpected_count = F.when(self._is_categorical, unseen_count).otherwise(
            F.col("n_outside")
        )
        return dict(
            self._named(
                self._bins.groupBy("slot").agg(F.sum(unexpected_count))
            ).collect()
        )

    @_thread_safe_cached_property
    def column_drift(self) -> DataFrame:
        """The population stability index (PSI) per column, with the share of columns that have drifted."""
        psi_df = materialize_in_memory(
            self._named(
                drift.stability(self._bins, ["slot"], drift.COLUMN_DRIFT_THRESHOLD)
            )
        )
        n_drifted = sum(row.drifted for row in psi_df.collect())
        return psi_df.withColumn("drifted_share", F.lit(n_drifted / len(self.columns)))

    @_thread_safe_cached_property
    def label_drift(self) -> DataFrame:
        return materialize_in_memory(drift.label_drift_from_counts(self._whole_rows))

    def column_summaries(self) -> DataFrame:
        """Return counts, moments and exact quantiles per dataset and column. Only values near a quantile are ranked."""
        self.prepare("_moments", "_frequencies")
        sketches_df = (
            self._first_scan
            if self.thorough
            else self._cells.groupBy(*_DATASET_SLOT_KEYS).agg(*sketch())
        )
        positions = [quantile_position(level) for level in SUMMARY_QUANTILES.values()]
        quantile_aggs = (
            quantile(level).alias(name) for name, level in SUMMARY_QUANTILES.items()
        )
        quantiles_df = (
            rank_near_positions(
                self._counts, _DATASET_SLOT_KEYS, positions, sketches_df, "n"
            )
            .groupBy(*_DATASET_SLOT_KEYS)
            .agg(*quantile_aggs)
        )
        summary_df = self._moments.join(self._frequencies, _DATASET_SLOT_KEYS).join(
            quantiles_df, _DATASET_SLOT_KEYS, "left"
        )
        count_columns = ("n_values", "n_missing", "n_distinct")
        return drift.with_dataset_names(self._named(summary_df)).select(
            "dataset",
            "column_name",
            *count_columns,
            "mean",
            "std",
            "min_value",
            *SUMMARY_QUANTILES,
            "max_value",
        )

    def missing_values(self) -> DataFrame:
        """Return the null count and null rate per dataset and column."""
        missing_share = (
            F.col("n_missing") / (F.col("n_missing") + F.col("n_values"))
        ).alias("missing_share")
        return drift.with_dataset_names(
            self._named(
                self._moments.select(*_DATASET_SLOT_KEYS, "n_missing", missing_share)
            )
        )

    def column_distributions(self) -> DataFrame:
        """Return each column's histogram for both datasets. Both edges of a categorical bin equal its value."""
        numeric_bins_df = drift.distribution(
            self._bins, self._ranges.filter(~self._is_categorical), ["slot"]
        ).drop("bin")
        categorical_bins_df = self._bins.filter(
            self._is_categorical & F.isnotnull("bin")
        ).selectExpr(
            "slot", "bin AS bin_low", "bin AS bin_high", "n_reference", "n_current"
        )
        return self._named(numeric_bins_df.unionByName(categorical_bins_df))

    def dataset_summary(self) -> DataFrame:
        """Summarize each dataset's size, missing values, constant columns, duplicate rows and date range."""
        self.prepare("moments", "n_rows_with_missing", "n_duplicate_rows")
        metrics = {
            "dataset string": (REFERENCE, CURRENT),
            "n_rows bigint": self.n_rows,
            "n_columns int": self.types.map(len),
            "n_missing_cells bigint": self.n_missing_cells,
            "n_rows_with_missing bigint": self.n_rows_with_missing,
            "n_columns_with_missing int": self._sum_over_columns(
                lambda row: row.n_missing > 0
            ),
            "missing_cell_share double": self.missing_cell_share,
            "n_constant_columns int": self.n_constant_columns,
            "n_duplicate_rows bigint": self.n_duplicate_rows,
            "first_date date": self._per_set(self._whole_rows, "first_date", None),
            "last_date date": self._per_set(self._whole_rows, "last_date", None),
        }
        return create_small_df(self.spark, zip(*metrics.values()), ", ".join(metrics))


class ScoreComparison:
    """Compare each model's reference and current scores, with one scan for score counts and one for customer counts."""

    def __init__(self, reference: DataFrame, current: DataFrame):
        self._cells = drift.union_reference_and_current(
            reference, current
        ).withColumnRenamed("model_predictions", "value")
        self._measures: dict[Callable, Callable] = {}

    @_thread_safe_cached_property
    def _counts(self) -> DataFrame:
        score_aggs = F.count("value").alias("n"), F.coalesce(
            F.sum("value"), F.lit(0.0)
        ).alias("sum")
        counts_df = self._cells.groupBy(*_MODEL_SET, "value").agg(*score_aggs)
        return add_running_totals(counts_df, _MODEL_SET, "value", ["n", "sum"])

    @_thread_safe_cached_property
    def _summaries(self) -> DataFrame:
        n = F.col("n")
        mean = F.try_divide("sum_total", "n_total")
        variance = F.try_divide(
            F.sum(n * F.pow(F.col("value") - mean, 2)), F.sum(n) - 1
        )
        summary_df = self._counts.groupBy(*_MODEL_SET).agg(
            F.sum(n).alias("n_values"),
            F.count("value").alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.when(statistics.is_non_constant(), F.max(mean))
            .otherwise(F.min("value"))
            .alias("mean"),
            F.when(statistics.is_non_constant(), F.sqrt(variance))
            .when(F.sum(n) > 1, 0.0)
            .alias("std"),
            *(quantile(level).alias(name) for name, level in SUMMARY_QUANTILES.items()),
            F.min_by("value", F.struct(-n, "value")).alias("most_common"),
            F.max(n).alias("n_most_common"),
        )
        return materialize_by_size(summary_df)

    @_thread_safe_cached_property
    def _ranges(self) -> DataFrame:
        return materialize_by_size(drift.compute_shared_ranges(self._summaries, _MODEL))

    @_thread_safe_cached_property
    def _bins(self) -> DataFrame:
        return materialize_by_size(
            drift.histogram(self._counts, self._ranges, _MODEL, "n")
        )

    @_thread_safe_cached_property
    def _customers(self) -> DataFrame:
        null_count_sql = "int(customer_id IS NULL) + int(value IS NULL)"
        pair_counts_df = self._cells.groupBy(
            *_MODEL_SET, "customer_id", "value"
        ).count()
        customer_stats_df = pair_counts_df.groupBy(*_MODEL_SET).agg(
            F.sum("count").alias("n_rows"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.expr(f"sum(count * ({null_count_sql})) AS n_missing_cells"),
            F.expr(f"sum(IF({null_count_sql} > 0, count, 0)) AS n_rows_with_missing"),
            F.expr("sum(count - 1) AS n_duplicate_rows"),
        )
        return materialize_by_size(customer_stats_df)

    @_thread_safe_cached_property
    def stability(self) -> DataFrame:
        """Summary statistics per ``dataset`` and the PSI, for each model with scores in both datasets."""
        psi_df = drift.stability(
            self._bins, _MODEL, drift.SCORE_DRIFT_THRESHOLD
        ).filter("n_reference > 0 AND n_current > 0")
        return materialize_by_size(
            drift.with_dataset_names(self._summaries.join(psi_df, _MODEL))
        )

    def _with_customers(self) -> DataFrame:
        stability_df, customer_stats_df = run_in_parallel(
            self._cells.sparkSession, lambda: self.stability, lambda: self._customers
        )
        return stability_df.join(
            drift.with_dataset_names(customer_stats_df), ["model_name", "dataset"]
        )

    def drift_report(self) -> DataFrame:
        """Return each dataset's counts, mean, standard deviation and tail quantiles with the :attr:`stability` PSI."""
        return self._with_customers().select(
            "model_name",
            "dataset",
            "n_rows",
            "n_customers",
            "mean",
            "std",
            "q05",
            "q95",
            "psi",
            "drifted",
        )

    def summary(self) -> DataFrame:
        """Return each dataset's score range, quartiles and mode, with data quality metrics for customer-score pairs."""
        return self._with_customers().selectExpr(
            "model_name",
            "dataset",
            "n_rows",
            "n_distinct",
            "min_value",
            "q25",
            "q50",
            "q75",
            "max_value",
            "most_common",
            "n_most_common / n_rows AS most_common_share",
            "n_missing_cells",
            "n_rows_with_missing",
            "int(n_customers <= 1) + int(n_distinct <= 1) AS n_constant_columns",
            "n_duplicate_rows",
        )

    def distribution(self) -> DataFrame:
        """Return each model's score histogram, using the same bins for both datasets."""
        return drift.distribution(self._bins, self._ranges, _MODEL)
