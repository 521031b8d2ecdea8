"""Outlier detection used to choose a treatment for each feature. Nulls are ignored throughout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.operators.cells import lookup_by_slot, melt, with_slot_names
from riskmart.operators.frames import materialize_in_memory
from riskmart.operators.quantiles import exact_quantiles, quantile, value_counts
from riskmart.operators.ranking import add_running_totals
from riskmart.operators.statistics import skewness, is_non_constant

# Counts above these limits are implausible for a retail borrower.
BUSINESS_LIMITS = {
    "num_credit_card": 20,
    "num_bank_accounts": 10,
    "num_of_loan": 15,
    "delay_from_due_date": 180,
}
RARE_SHARE_THRESHOLD = 0.01
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_Z = 0.6745


def _outlier_aggregates(is_outlier: Column) -> list[Column]:
    outlier = F.when(is_outlier, F.col("value"))
    return [
        F.count("value").alias("n_values"),
        F.count(outlier).alias("n_outliers"),
        (100 * F.count(outlier) / F.count("value")).alias("outlier_pct"),
        F.min(outlier).alias("min_outlier"),
        F.max(outlier).alias("max_outlier"),
    ]


def detect_iqr_outliers(
    df: DataFrame, features: Sequence[str], factor: float = 1.5
) -> DataFrame:
    """Summarize values more than ``factor`` interquartile ranges outside the quartiles.

    Return one row per feature with non-null values, including a recommended treatment, skewness and kurtosis.
    """
    long_df = melt(df, features)
    margin = factor * (F.col("third") - F.col("first"))
    bounds = exact_quantiles(long_df, ["slot"], {"first": 0.25, "third": 0.75}).select(
        "slot",
        (F.col("first") - margin).alias("lower_bound"),
        (F.col("third") + margin).alias("upper_bound"),
    )
    is_outlier = ~F.col("value").between(F.col("lower_bound"), F.col("upper_bound"))
    summary = (
        long_df.join(F.broadcast(materialize_in_memory(bounds)), "slot")
        .groupBy("slot")
        .agg(
            *_outlier_aggregates(is_outlier),
            (100 * F.count_if(is_outlier) / F.count("*")).alias("pct_of_rows"),
            F.max("lower_bound").alias("lower_bound"),
            F.max("upper_bound").alias("upper_bound"),
            skewness().alias("skewness"),
            F.when(is_non_constant(), F.kurtosis("value")).alias("kurtosis"),
        )
    )
    outlier_pct = F.col("outlier_pct")
    advice = (
        F.when(outlier_pct > 5, "cap_or_transform")
        .when(outlier_pct > 1, "investigate")
        .otherwise("ok")
    )
    return with_slot_names(summary, features).withColumns(
        {"advice": advice, "high_outliers": outlier_pct > 5}
    )


def detect_zscore_outliers(
    df: DataFrame, features: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Summarize values more than ``threshold`` population standard deviations from the mean.

    Return one row per feature with non-null values. The reported bounds use the sample standard deviation and do not
    determine which values are outliers.
    """
    long_df = melt(df, features).filter(F.isnotnull("value"))
    moments = long_df.groupBy("slot").agg(
        F.avg("value").alias("mean"),
        F.when(is_non_constant(), F.stddev_pop("value")).alias("spread"),
        F.stddev_samp("value").alias("sample_spread"),
    )
    mean = F.col("mean")
    margin = threshold * F.col("sample_spread")
    summary = (
        long_df.join(F.broadcast(materialize_in_memory(moments)), "slot")
        .groupBy("slot")
        .agg(
            *_outlier_aggregates(
                F.abs(F.col("value") - mean) > threshold * F.col("spread")
            ),
            F.max(mean - margin).alias("lower_bound"),
            F.max(mean + margin).alias("upper_bound"),
        )
    )
    return with_slot_names(summary, features)


def value_distribution(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the distinct values of each count feature with their frequencies, ranked by ascending value."""
    counts = value_counts(melt(df, features), ["slot"]).withColumn("distinct", F.lit(1))
    share = F.col("n") / F.col("n_total")
    return with_slot_names(
        add_running_totals(counts, ["slot"], "value", ["n", "distinct"]), features
    ).select(
        "feature",
        F.col("value").cast("int").alias("feature_value"),
        F.col("n").alias("n_rows"),
        share.alias("share"),
        (share < RARE_SHARE_THRESHOLD).alias("rare"),
        (F.col("distinct_before") + 1).cast("int").alias("ordinal"),
    )


def detect_discrete_outliers(
    df: DataFrame,
    features: Sequence[str],
    limits: Mapping[str, int] = BUSINESS_LIMITS,
    z_threshold: float = 3.5,
) -> DataFrame:
    """Count rare values, business limit violations and modified z-score outliers.

    Return one row per count feature with non-null values. The input is scanned once; both the median and the median
    absolute deviation (MAD) are computed from the value counts.
    """
    value, n = F.col("value"), F.col("n")
    ranked = add_running_totals(
        value_counts(melt(df, features), ["slot"]), ["slot"], "value", ["n"]
    )
    medians = ranked.groupBy("slot").agg(quantile(0.5).alias("median"))
    counts = ranked.join(
        F.broadcast(materialize_in_memory(medians)), "slot"
    ).withColumn("deviation", F.abs(value - F.col("median")))

    deviations = counts.select("slot", F.col("deviation").alias("value"), "n")
    mads = (
        add_running_totals(deviations, ["slot"], "value", ["n"])
        .groupBy("slot")
        .agg(quantile(0.5).alias("mad"))
    )

    def count_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    modified_zscore = F.try_divide(_MAD_TO_Z * F.col("deviation"), "mad")
    summary = (
        counts.join(F.broadcast(materialize_in_memory(mads)), "slot")
        .groupBy("slot")
        .agg(
            F.count("*").alias("n_distinct"),
            F.min(value).cast("int").alias("min_value"),
            F.max(value).cast("int").alias("max_value"),
            F.max("median").alias("median"),
            F.max("mad").alias("mad"),
            F.count_if(n / F.col("n_total") < RARE_SHARE_THRESHOLD).alias(
                "n_rare_values"
            ),
            count_rows_if(value > lookup_by_slot(map(limits.get, features))).alias(
                "n_business_outliers"
            ),
            count_rows_if(modified_zscore > z_threshold).alias(
                "n_statistical_outliers"
            ),
        )
    )
    needs_review = (
        F.greatest("n_rare_values", "n_business_outliers", "n_statistical_outliers") > 0
    )
    return with_slot_names(summary, features).withColumn("review", needs_review)
