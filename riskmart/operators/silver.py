"""Convert raw extracts to typed, cleaned silver tables. All transformations are narrow, so nothing is shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from riskmart import catalog
from riskmart.functions import cleaning, delinquency
from riskmart.functions.flags import indicator, one_hot
from riskmart.functions.parsing import is_first_of_month, parse_date, parse_number
from riskmart.sources.schemas import LEDGER_NUMERIC_COLUMNS, SILVER


def _has_date_type(extract: DataFrame) -> bool:
    return isinstance(extract.schema["snapshot_date"].dataType, DateType)


def parse_snapshot_date(extract: DataFrame) -> Column:
    """Return ``snapshot_date`` as a date, parsing it if the source column is a string."""
    return (
        F.col("snapshot_date")
        if _has_date_type(extract)
        else parse_date(F.col("snapshot_date"))
    )


def filter_monthly_snapshots(
    extract: DataFrame, months: Sequence[date] | None = None
) -> DataFrame:
    """Keep the rows for a monthly load: those dated the first of a month, or in ``months`` if given.

    ``snapshot_date`` is cast to a date and all other columns are unchanged. The filter is applied
    to the raw column to allow predicate pushdown.
    """
    snapshot_date = F.col("snapshot_date")
    if _has_date_type(extract):
        return extract.filter(
            F.dayofmonth(snapshot_date) == 1
            if months is None
            else snapshot_date.isin(list(months))
        )
    predicate = (
        is_first_of_month(snapshot_date)
        if months is None
        else snapshot_date.isin([month.isoformat() for month in months])
    )
    return extract.filter(predicate).withColumn(
        "snapshot_date", snapshot_date.try_cast("date")
    )


def _apply_rules(
    rules: Mapping[str, cleaning.NumericCleaningRule],
) -> dict[str, Column]:
    return {name: rule.apply(F.col(name)) for name, rule in rules.items()}


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Cast the ledger columns, defaulting unparseable numbers to 0, and derive months on book and days past due."""
    numeric_columns = {
        name: F.coalesce(parse_number(F.col(name), dtype), F.lit(0).cast(dtype))
        for name, dtype in LEDGER_NUMERIC_COLUMNS.items()
    }
    snapshot_date = F.col("snapshot_date")
    overdue_amt = F.col("overdue_amt")
    installments_missed = F.col("installments_missed")
    return (
        filter_monthly_snapshots(ledger)
        .withColumns(
            {**numeric_columns, "loan_start_date": parse_date(F.col("loan_start_date"))}
        )
        .withColumn(
            "installments_missed",
            delinquency.installments_missed(overdue_amt, F.col("due_amt")),
        )
        .withColumns(
            {
                "mob": F.col("installment_num"),
                "first_missed_date": delinquency.first_missed_date(
                    snapshot_date, installments_missed
                ),
                "dpd": delinquency.days_past_due(
                    snapshot_date, overdue_amt, installments_missed
                ),
            }
        )
        .selectExpr(*SILVER[catalog.LEDGER].names)
    )


def clean_attributes(attributes: DataFrame) -> DataFrame:
    """Clean name, age and SSN, and one-hot encode the occupation."""
    occupation = F.col("occupation")
    cleaned_columns = {
        **_apply_rules(cleaning.ATTRIBUTE_RULES),
        "name": cleaning.clean_name(F.col("name")),
        "ssn": cleaning.clean_ssn(F.col("ssn")),
        "occupation": cleaning.clean_occupation(occupation),
    }
    flags = {
        catalog.flag_column_name("occupation", title): indicator(
            occupation == title.replace("_", " ")
        )
        for title in catalog.OCCUPATIONS
    }
    flags["occupation_unknown"] = indicator(occupation.isNull())
    cleaned_df = (
        filter_monthly_snapshots(attributes)
        .withColumns(cleaned_columns)
        .withColumns(flags)
    )
    return cleaned_df.selectExpr(*SILVER[catalog.ATTRIBUTES].names)


def clean_financials(
    financials: DataFrame,
    flag_unknown_behaviour: bool = False,
    whole_word_and: bool = False,
) -> DataFrame:
    """Clean the credit file's numeric columns and encode its categorical columns and loan list as flags.

    The set of flags is fixed, so every month has the same schema. Saved models were trained with
    ``payment_behaviour_none`` always 0; ``flag_unknown_behaviour`` sets it for unrecognized and
    missing behaviours. For ``whole_word_and`` see :func:`riskmart.functions.cleaning.parse_loan_list`.
    """
    loan_types = F.transform(
        cleaning.parse_loan_list(F.col("type_of_loan"), whole_word_and),
        cleaning.loan_type_key,
    )
    is_known_behaviour = indicator(
        F.col("payment_behaviour").isin(*catalog.PAYMENT_BEHAVIOURS)
    )
    cleaned_columns = {
        **_apply_rules(cleaning.FINANCIAL_RULES),
        "credit_history_months": cleaning.parse_history_months(
            F.col("credit_history_age")
        ),
        **one_hot("credit_mix", catalog.CREDIT_MIXES),
        "credit_mix_none": indicator(
            F.isnull("credit_mix") | (F.col("credit_mix") == "_")
        ),
        **one_hot("payment_of_min_amount", catalog.MINIMUM_PAYMENT_ANSWERS),
        "payment_of_min_amount_none": indicator(F.isnull("payment_of_min_amount")),
        **one_hot("payment_behaviour", catalog.PAYMENT_BEHAVIOURS),
        "payment_behaviour_none": (
            1 - is_known_behaviour if flag_unknown_behaviour else F.lit(0)
        ),
    }
    for loan_type in catalog.LOAN_TYPES:
        cleaned_columns[catalog.flag_column_name("loan", loan_type)] = indicator(
            F.array_contains("loan_types", loan_type)
        )
    monthly_df = filter_monthly_snapshots(financials).withColumn(
        "loan_types", loan_types
    )
    return monthly_df.withColumns(cleaned_columns).selectExpr(
        *SILVER[catalog.FINANCIALS].names
    )


def clean_clickstream(clickstream: DataFrame) -> DataFrame:
    """Filter the clickstream to monthly snapshots. The source is already typed and needs no other cleaning."""
    return filter_monthly_snapshots(clickstream).selectExpr(
        *SILVER[catalog.CLICKSTREAM].names
    )


CLEANERS = {
    catalog.LEDGER: clean_ledger,
    catalog.ATTRIBUTES: clean_attributes,
    catalog.FINANCIALS: clean_financials,
    catalog.CLICKSTREAM: clean_clickstream,
}


def clean_extracts(extracts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean each extract and return the silver DataFrames keyed by dataset."""
    return {
        dataset: CLEANERS[dataset](extract) for dataset, extract in extracts.items()
    }
