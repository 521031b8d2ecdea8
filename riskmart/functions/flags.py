"""Indicator columns: 1 or 0, never null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmart.catalog import flag_column_name


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def one_hot(column_name: str, categories: Iterable[str]) -> dict[str, Column]:
    """One-hot encode ``column_name`` by exact match against each category."""
    value = F.col(column_name)
    return {
        flag_column_name(column_name, category): indicator(value == category)
        for category in categories
    }


def bucket_flags(
    prefix: str, value: Column, lower_bounds: Mapping[str, int | None]
) -> dict[str, Column]:
    """Build one flag per bucket from ascending, inclusive lower bounds, plus a ``none`` flag for nulls."""
    upper_bounds = [*list(lower_bounds.values())[1:], None]
    flags = {}
    for (bucket, lower), upper in zip(lower_bounds.items(), upper_bounds):
        meets_lower = value.isNotNull() if lower is None else value >= lower
        flags[flag_column_name(prefix, bucket)] = indicator(
            meets_lower if upper is None else meets_lower & (value < upper)
        )
    return {**flags, flag_column_name(prefix, "none"): indicator(value.isNull())}


def active_flags(flags: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of the flags set to 1, as a readable summary of wide rows."""
    name_exprs = ", ".join(f"IF({flag} = 1, '{flag}', NULL)" for flag in sorted(flags))
    return F.expr(f"concat_ws(',', {name_exprs})").alias("active_flags")
