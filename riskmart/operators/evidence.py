"""Weight of evidence (WoE) and information value (IV): how well each feature separates defaults from good loans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.cells import lookup_by_slot, melt, with_slot_names
from riskmart.operators.drift import EMPTY_BIN_PROPORTION
from riskmart.operators.quantiles import rank_near_positions, value_at

NULL_BIN = -1


def _compute_cut_points(
    df: DataFrame, numeric_columns: Sequence[str], n_bins: int
) -> list[list[float | None]]:
    """Return each feature's distinct equal-frequency cut points, padded with None to length ``n_bins - 1``."""
    positions = [
        F.expr(f"({i} * (n_total - 1) + {n_bins - 1}) div {n_bins}")
        for i in range(1, n_bins)
    ]
    ranked_df = rank_near_positions(melt(df, numeric_columns), ["slot"], positions)
    cuts_by_slot = dict(
        ranked_df.groupBy("slot")
        .agg(F.array_distinct(F.array(*map(value_at, positions))))
        .collect()
    )
    return [
        [*cuts_by_slot.get(slot, ()), *[None] * n_bins][: n_bins - 1]
        for slot in range(len(numeric_columns))
    ]


def weight_of_evidence(
    df: DataFrame,
    numeric_columns: Sequence[str],
    flag_columns: Sequence[str],
    n_bins: int = 10,
) -> DataFrame:
    """Compute WoE and IV, with one row per feature and non-empty bin.

    The result is empty unless there are both good and defaulted loans. Flags are binned by value. A numeric
    value's bin index is the number of exact quantile cut points below it, so ties share a bin.
    """
    value = F.col("value")
    above_cut_flags = [
        F.when(value > lookup_by_slot(cuts), 1).otherwise(0)
        for cuts in zip(*_compute_cut_points(df, numeric_columns, n_bins))
    ]
    bin_index = (
        F.when(value.isNull(), NULL_BIN)
        .when(F.col("slot") < len(numeric_columns), sum(above_cut_flags))
        .otherwise(value)
    )
    counts_df = (
        melt(df, [*numeric_columns, *flag_columns], ["label"])
        .groupBy("slot", bin_index.cast("int").alias("bin"))
        .agg(
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.expr("count_if(label = 0) AS n_good"),
            F.expr("count_if(label = 1) AS n_bad"),
        )
    )
    feature_window = Window.partitionBy("slot")

    def bin_proportion(count_column: str) -> Column:
        proportion = F.try_divide(
            count_column, F.sum(count_column).over(feature_window)
        )
        return F.when(proportion == 0, EMPTY_BIN_PROPORTION).otherwise(proportion)

    good_share = F.col("good")
    bad_share = F.col("bad")
    woe = F.col("woe")
    woe_df = counts_df.withColumns(
        {"good": bin_proportion("n_good"), "bad": bin_proportion("n_bad")}
    ).withColumn("woe", F.ln(good_share / bad_share))
    iv_df = woe_df.filter(woe.isNotNull()).withColumn(
        "information_value", F.sum((good_share - bad_share) * woe).over(feature_window)
    )
    return with_slot_names(iv_df.drop("good", "bad"), [*numeric_columns, *flag_columns])
