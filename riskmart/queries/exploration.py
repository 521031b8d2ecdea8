"""Exploratory analyses of the training set that guide feature selection and preprocessing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskmart import catalog
from riskmart.operators import evidence, outliers, preprocessing, statistics
from riskmart.operators.collinearity import compute_correlations
from riskmart.operators.preprocessing import TreatmentConfig
from riskmart.operators.quantiles import approximate_quantiles
from riskmart.periods import ModelCalendar
from riskmart.queries.inputs import (
    RUN_DATE,
    DateLike,
    read_feature_archive,
    read_silver_table,
    read_train_rows,
)
from riskmart.sources.mart import Mart

LEDGER_RECIPES = {
    **dict.fromkeys(
        ("loan_amt", "due_amt"), TreatmentConfig(0.25, 0.75, widen=1.5, log_above=0.5)
    ),
    **dict.fromkeys(
        ("paid_amt", "overdue_amt", "balance"),
        TreatmentConfig(0.01, 0.99, log_above=0.5),
    ),
}
_OUTLIER_COUNTS = ("feature", "n_values", "n_outliers", "outlier_pct")
_OUTLIER_BOUNDS = ("lower_bound", "upper_bound", "min_outlier", "max_outlier")


def missing_value_counts(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Rank the features by missing value count."""
    return statistics.rank_by_missing_values(
        read_train_rows(spark, data_dir, model_date), catalog.FEATURES
    )


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feature pairs with identical values, per month."""
    return statistics.duplicate_columns(
        read_feature_archive(spark, data_dir), catalog.FEATURES, "snapshot_date"
    )


def iqr_outliers(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Summarize each numeric feature's outliers under the IQR rule and recommend a treatment."""
    outlier_stats_df = outliers.detect_iqr_outliers(
        read_train_rows(spark, data_dir, model_date), catalog.NUMERIC
    )
    return outlier_stats_df.select(
        *_OUTLIER_COUNTS, "pct_of_rows", *_OUTLIER_BOUNDS, "advice"
    )


def click_feature_shape(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compute the skewness, excess kurtosis and outlier percentage of the clickstream features."""
    outlier_stats_df = outliers.detect_iqr_outliers(
        read_train_rows(spark, data_dir, model_date), catalog.CLICK_MEANS
    )
    return outlier_stats_df.select(
        "feature", "n_values", "skewness", "kurtosis", "outlier_pct", "high_outliers"
    )


def zscore_outliers(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Summarize the values more than three standard deviations from the mean, per continuous feature."""
    outlier_stats_df = outliers.detect_zscore_outliers(
        read_train_rows(spark, data_dir, model_date), catalog.CONTINUOUS
    )
    return outlier_stats_df.select(*_OUTLIER_COUNTS, *_OUTLIER_BOUNDS)


def discrete_outliers(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Count each discrete feature's rare values, business-rule violations and statistical outliers."""
    return outliers.detect_discrete_outliers(
        read_train_rows(spark, data_dir, model_date), catalog.DISCRETE
    )


def discrete_value_counts(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return the full value distribution of each discrete feature, with rare values flagged."""
    return outliers.value_distribution(
        read_train_rows(spark, data_dir, model_date), catalog.DISCRETE
    )


def approx_cap_bounds(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compute approximate quantiles for imputation and capping in a single scan."""
    return approximate_quantiles(
        read_train_rows(spark, data_dir, model_date), catalog.NUMERIC
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compute pairwise feature correlations and rank the highly correlated pairs."""
    return compute_correlations(read_train_rows(spark, data_dir, model_date)).pairs()


def variance_inflation(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF)."""
    return compute_correlations(
        read_train_rows(spark, data_dir, model_date)
    ).inflation()


def multicollinearity_summary(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return a one-row summary of feature multicollinearity."""
    return compute_correlations(read_train_rows(spark, data_dir, model_date)).summary()


def vif_elimination(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """List the features to drop, in order, until every variance inflation factor is below 10."""
    return compute_correlations(
        read_train_rows(spark, data_dir, model_date)
    ).elimination()


def log_skew_roundtrip(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Fit log transforms for skewed features on the training set, then apply and invert them on out-of-time data."""
    calendar = ModelCalendar.at(model_date)
    archive_df = read_feature_archive(spark, data_dir)
    shifts = preprocessing.fit_log_shifts(
        calendar.train.of(archive_df), catalog.CONTINUOUS
    )
    return preprocessing.round_trip_log_transform(calendar.oot.of(archive_df), shifts)


def skewness_change(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Measure how much preprocessing reduces the skewness of each transformed feature."""
    train_df = read_train_rows(spark, data_dir, model_date)
    return preprocessing.skewness_change(
        train_df, preprocessing.fit_preprocessing(train_df)
    )


def weight_of_evidence(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compute each feature's weight of evidence per bin and its information value."""
    return evidence.weight_of_evidence(
        read_train_rows(spark, data_dir, model_date), catalog.NUMERIC, catalog.FLAGS
    )


def custom_column_treatment(
    spark: SparkSession,
    data_dir: str,
    model_date: DateLike = RUN_DATE,
    recipes: Mapping[str, TreatmentConfig] = LEDGER_RECIPES,
) -> DataFrame:
    """Cap and log-transform the amounts of all ledger rows, using stored parameters fitted on the training window."""
    ledger_df = read_silver_table(spark, data_dir, catalog.LEDGER)
    params_table = Mart.scratch(spark).caps_and_logs("ledger")
    params_table.overwrite(
        preprocessing.fit_caps_and_logs(
            ModelCalendar.at(model_date).train.of(ledger_df), recipes
        )
    )
    transformed_df = preprocessing.cap_and_log(ledger_df, params_table.read())
    return transformed_df.select(
        "loan_id", "snapshot_date", "installment_num", *recipes
    )
