"""Cleaning rules for application and credit file fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmart.functions.parsing import parse_number

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_MAX_INT = 2**31 - 1


@dataclass(frozen=True)
class NumericCleaningRule:
    """Cleaning steps for one numeric field, applied in attribute order."""

    kind: str
    drop_underscores: bool = False
    digits_only: bool = False
    unsigned: bool = False
    implausible_above: int | None = None
    cap: float | None = None

    def apply(self, text: Column) -> Column:
        """Return the cleaned number, or null if it is unparseable or exceeds the plausibility limit."""
        if self.drop_underscores:
            text = F.replace(text, F.lit("_"))
        if self.digits_only:
            text = F.when(text.rlike(r"\A[0-9]+\z"), text)
        value = parse_number(text, self.kind)
        if self.unsigned:
            # Cast to double first because abs() overflows on the minimum int.
            value = F.abs(value.cast("double")).try_cast(self.kind)
        if self.implausible_above is not None:
            value = F.when(value <= self.implausible_above, value)
        if self.cap is not None:
            value = F.when(value > self.cap, F.lit(self.cap).cast(self.kind)).otherwise(
                value
            )
        return value


# The lender's plausibility limits. The placeholders "_" and "__10000__" parse to null, so they need no rule.
ATTRIBUTE_RULES = {
    "age": NumericCleaningRule(
        "int", drop_underscores=True, unsigned=True, implausible_above=120
    )
}
FINANCIAL_RULES = {
    "annual_income": NumericCleaningRule("float", drop_underscores=True),
    "monthly_inhand_salary": NumericCleaningRule("float"),
    "num_bank_accounts": NumericCleaningRule(
        "int", unsigned=True, implausible_above=15
    ),
    "num_credit_card": NumericCleaningRule("int", implausible_above=15),
    "interest_rate": NumericCleaningRule("int", implausible_above=40),
    "num_of_loan": NumericCleaningRule(
        "int", drop_underscores=True, unsigned=True, implausible_above=15
    ),
    "delay_from_due_date": NumericCleaningRule("int", unsigned=True),
    "num_of_delayed_payment": NumericCleaningRule(
        "int", drop_underscores=True, digits_only=True, implausible_above=50
    ),
    "changed_credit_limit": NumericCleaningRule("float", unsigned=True),
    "outstanding_debt": NumericCleaningRule("float", drop_underscores=True),
    "credit_utilization_ratio": NumericCleaningRule("float"),
    "total_emi_per_month": NumericCleaningRule("float", cap=1000.0),
    "amount_invested_monthly": NumericCleaningRule("float"),
    "monthly_balance": NumericCleaningRule("float"),
    "num_credit_inquiries": NumericCleaningRule("int", implausible_above=30),
}


def clean_name(name: Column) -> Column:
    """Keep only ASCII letters, whitespace and hyphens, then trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(name, r"[^A-Za-z\s-]+", ""))


def clean_ssn(ssn: Column) -> Column:
    """Return the SSN if it matches ``ddd-dd-dddd``, otherwise null."""
    return F.when(ssn.rlike(r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"), ssn)


def clean_occupation(occupation: Column) -> Column:
    """Normalize to lowercase, space-separated words. The all-underscore placeholder becomes null."""
    return F.when(
        ~occupation.rlike(r"\A_+\z"),
        F.lower(F.trim(F.replace(occupation, F.lit("_"), F.lit(" ")))),
    )


def parse_history_months(text: Column) -> Column:
    """Parse a string like ``7 Years and 2 Months`` into total months. Missing or unparseable parts count as 0."""

    def extract_count(unit: str) -> Column:
        digits = F.regexp_substr(text, F.lit(rf"(?<![0-9])[0-9]++(?=\s+{unit})"))
        return F.coalesce(digits.try_cast("int"), F.lit(0)).cast("bigint")

    return F.least(
        extract_count("Years") * 12 + extract_count("Months"), F.lit(_MAX_INT)
    ).cast("int")


def parse_loan_list(text: Column, whole_word_and: bool = False) -> Column:
    """Split a loan list into an array of lowercase items. Null input returns an empty array.

    By default this splits on every "and", even inside a word, to match how saved models were
    trained. Set ``whole_word_and`` to keep names like "standard loan" intact.
    """
    parts = F.split(
        F.lower(F.coalesce(text, F.lit(""))),
        r",|\band\b" if whole_word_and else ",|and",
    )
    return F.array_remove(
        F.transform(parts, lambda part: F.btrim(part, F.lit(WHITE_SPACE))), ""
    )


def loan_type_key(item: Column) -> Column:
    """Normalize a loan list item to the suffix of its flag column."""
    return F.replace(F.replace(item, F.lit(" "), F.lit("_")), F.lit("-"), F.lit("_"))
