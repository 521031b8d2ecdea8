"""Split labelled data into train, test and out-of-time sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.frames import create_small_df
from riskmart.operators.ranking import assign_random_positions
from riskmart.periods import ModelCalendar

SPLITS = ("train", "test", "oot")


def split_by_time(df: DataFrame, calendar: ModelCalendar) -> DataFrame:
    """Filter to the modelling period and assign each row a ``split`` based on its date."""
    split = (
        F.when(calendar.train.covers(), "train")
        .when(calendar.test.covers(), "test")
        .otherwise("oot")
    )
    return calendar.modelling.of(df).withColumn("split", split)


def split_at_random(
    df: DataFrame, calendar: ModelCalendar, test_fraction: float = 0.2, seed: int = 88
) -> DataFrame:
    """Split like :func:`split_by_time`, but sample the test rows at random, stratified by label."""
    development_df = calendar.modelling.of(df).filter(~calendar.oot.covers())
    indexed_df, _ = assign_random_positions(development_df, seed, strata=["label"])
    position = F.col("position")
    is_test = F.floor((position + 1) * test_fraction) > F.floor(
        position * test_fraction
    )
    train_test_df = indexed_df.withColumn(
        "split", F.when(is_test, "test").otherwise("train")
    ).drop("position")
    return train_test_df.unionByName(
        calendar.oot.of(df).withColumn("split", F.lit("oot"))
    )


def summarize_windows(df: DataFrame, calendars: Sequence[ModelCalendar]) -> DataFrame:
    """Compute the row count and default rate for every window of every calendar in a single scan."""
    windows = [
        (calendar.model_date, split, period.start, period.end)
        for calendar in calendars
        for split, period in calendar.windows().items()
    ]
    daily_counts_df = df.groupBy("snapshot_date").agg(
        F.count("*").alias("n_rows"), F.expr("count_if(label = 1) AS n_bad")
    )
    windows_df = create_small_df(
        df.sparkSession,
        windows,
        "model_date date, split string, start_date date, end_date date",
    )
    months = F.explode(
        F.sequence(
            F.trunc("start_date", "month"), "end_date", F.expr("INTERVAL 1 MONTH")
        )
    )
    # Using the month as a join key keeps this an equi-join.
    join_condition = F.expr(
        "trunc(snapshot_date, 'month') = month AND snapshot_date BETWEEN start_date AND end_date"
    )
    window_counts_df = (
        windows_df.withColumn("month", months)
        .join(daily_counts_df, join_condition, "left")
        .groupBy(*windows_df.columns)
        .agg(
            *(
                F.coalesce(F.sum(column), F.lit(0)).alias(column)
                for column in ("n_rows", "n_bad")
            )
        )
    )
    return window_counts_df.withColumn("default_rate", F.try_divide("n_bad", "n_rows"))
