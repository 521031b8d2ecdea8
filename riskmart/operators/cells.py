"""Reshape wide tables to long format, so that one grouped aggregation computes statistics for many columns.

A cell is a row with a ``slot``, the index of its column in a given list, and a ``value``.
Grouping and joining by index is much cheaper than by name, so column names are restored only
after aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.functions.literals import double_array


def as_doubles(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles, which represents every int and float exactly."""
    values = ", ".join(f"double(`{column}`)" for column in columns)
    return F.expr(f"CAST(array({values}) AS ARRAY<DOUBLE>)")


def melt(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, with the ``id_columns``, a ``slot`` and a double ``value``.

    Exploding an array generates far less code than ``unpivot``, which copies the plan per column.
    """
    return df.select(
        *id_columns, F.posexplode(as_doubles(columns)).alias("slot", "value")
    )


def lookup_by_slot(values: Iterable[float | None]) -> Column:
    """Look up the entry of ``values`` for each cell's slot. Unlike a join, this needs no extra job."""
    return double_array(values)[F.col("slot")]


def slot_isin(columns: Sequence[str], subset: Iterable[str]) -> Column:
    """Return whether a cell's slot in ``columns`` refers to a column in ``subset``."""
    subset = set(subset)
    return lookup_by_slot(float(column in subset) for column in columns) == 1


def slot_name(columns: Sequence[str], slot: str = "slot") -> Column:
    """Map a slot to its column name."""
    return F.expr(
        f"CAST(array({', '.join(map(repr, columns))}) AS ARRAY<STRING>)[{slot}]"
    )


def with_slot_names(
    summary_df: DataFrame, columns: Sequence[str], output_column: str = "feature"
) -> DataFrame:
    """Replace ``slot`` with an ``output_column`` that holds the original column name."""
    return summary_df.withColumn("slot", slot_name(columns)).withColumnRenamed(
        "slot", output_column
    )
