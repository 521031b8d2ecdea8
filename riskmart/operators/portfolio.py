"""Delinquency reports on the silver ledger, used to choose a definition of default."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.frames import create_small_df
from riskmart.operators.labels import STANDARD_LABEL, LabelDefinition

MATURITY_MOB = 10
MATURITY_LABEL = LabelDefinition(30, MATURITY_MOB)
CANDIDATE_DEFINITIONS = tuple(
    LabelDefinition(days, mob)
    for mob in range(1, MATURITY_MOB)
    for days in (30, 60, 90)
)


def bad_rate_curve(
    ledger: DataFrame,
    started_before: date,
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Compute the bad rate of ledger rows by month on book, for loans old enough to have matured."""
    matured = ledger.filter(F.col("loan_start_date") < started_before)
    counts = matured.groupBy("mob").agg(
        F.count("*").alias("n_rows"), F.sum(definition.is_bad()).alias("n_bad")
    )
    return counts.withColumn("bad_rate", F.col("n_bad") / F.col("n_rows"))


def loans_at_maturity(
    ledger: DataFrame,
    started_before: date,
    definition: LabelDefinition = STANDARD_LABEL,
    mob: int = MATURITY_MOB,
) -> DataFrame:
    """Return the ledger rows of matured loans at their final installment, each with its default flag."""
    matured = ledger.filter(
        (F.col("mob") == mob) & (F.col("loan_start_date") < started_before)
    )
    flag = definition.is_bad().alias("dpd_flag")
    return matured.select(
        "loan_id",
        "customer_id",
        "loan_start_date",
        "snapshot_date",
        "overdue_amt",
        "dpd",
        flag,
    )


def vintage_curves(
    ledger: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Compute the counts and rates of bad and ever-bad loans by vintage (origination month) and month on book."""
    loan_months = (
        ledger.filter(F.isnotnull("loan_start_date"))
        .groupBy(F.trunc("loan_start_date", "month").alias("vintage"), "loan_id", "mob")
        .agg(F.max(definition.is_bad()).alias("bad"))
    )
    # Rows are already deduplicated, so each window partition has one row per installment of a single loan.
    loan_window = Window.partitionBy("vintage", "loan_id").orderBy("mob")
    counts = (
        loan_months.withColumn("ever_bad", F.max("bad").over(loan_window))
        .groupBy("vintage", "mob")
        .agg(
            F.count("*").alias("n_loans"),
            F.sum("bad").alias("n_bad"),
            F.sum("ever_bad").alias("n_ever_bad"),
        )
    )
    return counts.withColumns(
        {
            "bad_rate": F.col("n_bad") / F.col("n_loans"),
            "ever_bad_rate": F.col("n_ever_bad") / F.col("n_loans"),
        }
    )


def roll_rates(ledger: DataFrame, max_missed: int = 10_000) -> DataFrame:
    """Compute month-over-month transition rates between delinquency states.

    A loan's state is its maximum number of missed installments in the month, capped at ``max_missed``. A loan
    without a row in the next calendar month contributes no transition.
    """
    month = F.col("snapshot_date")
    is_overdue = (F.col("overdue_amt") > 0) & (F.col("due_amt") > 0)
    missed = F.when(
        is_overdue, F.least("installments_missed", F.lit(max_missed))
    ).otherwise(0)
    states = ledger.groupBy("loan_id", month).agg(F.max(missed).alias("from_missed"))
    # Rows are already deduplicated, so each window partition has one row per month of a single loan.
    window = Window.partitionBy("loan_id").orderBy(month)
    next_state = F.when(
        F.lead(month).over(window) == F.add_months(month, 1),
        F.lead("from_missed").over(window),
    )
    transitions = (
        states.withColumn("to_missed", next_state)
        .filter(F.isnotnull("to_missed"))
        .groupBy(month, "from_missed", "to_missed")
        .agg(F.count("*").alias("n_loans"))
    )
    n_from = F.sum("n_loans").over(Window.partitionBy(month, "from_missed"))
    return transitions.withColumn("n_from", n_from).withColumn(
        "roll_rate", F.col("n_loans") / F.col("n_from")
    )


def compare_label_definitions(
    ledger: DataFrame,
    definitions: Sequence[LabelDefinition] = CANDIDATE_DEFINITIONS,
    ground_truth: LabelDefinition = MATURITY_LABEL,
) -> DataFrame:
    """Compute each candidate definition's bad rate and the number of ``ground_truth`` bad loans it captures."""
    mobs = sorted(
        {
            ground_truth.mob_cutoff,
            *(definition.mob_cutoff for definition in definitions),
        }
    )
    loans = (
        ledger.select("loan_id", "mob", F.coalesce("dpd", F.lit(0)).alias("dpd"))
        .groupBy("loan_id")
        .agg(
            *(
                F.max(F.when(F.col("mob") == mob, F.col("dpd"))).alias(f"dpd_{mob}")
                for mob in mobs
            )
        )
    )
    dpd_by_mob = F.create_map(
        *(expr for mob in mobs for expr in (F.lit(mob), F.col(f"dpd_{mob}")))
    )
    mature_bad = (
        F.col(f"dpd_{ground_truth.mob_cutoff}") >= ground_truth.dpd_cutoff
    ).alias("mature_bad")
    state_counts = (
        loans.select(mature_bad, F.explode(dpd_by_mob).alias("mob_cutoff", "dpd"))
        .filter(F.isnotnull("dpd"))
        .groupBy("mob_cutoff", "dpd", "mature_bad")
        .count()
    )
    definitions_df = create_small_df(
        ledger.sparkSession,
        [
            (definition.mob_cutoff, definition.dpd_cutoff, definition.name)
            for definition in definitions
        ],
        "mob_cutoff int, dpd_cutoff int, label_def string",
    )

    def count_loans_if(condition: str) -> Column:
        return F.expr(f"coalesce(sum(IF({condition}, count, 0)), 0)")

    return (
        definitions_df.join(state_counts, "mob_cutoff", "left")
        .groupBy(*definitions_df.columns)
        .agg(
            count_loans_if("true").alias("n_loans"),
            count_loans_if("dpd >= dpd_cutoff").alias("n_bad"),
            F.try_divide(
                count_loans_if("dpd >= dpd_cutoff"), count_loans_if("true")
            ).alias("bad_rate"),
            count_loans_if("mature_bad").alias("n_mature_bad"),
            count_loans_if("mature_bad AND dpd >= dpd_cutoff").alias("n_caught"),
        )
    )
