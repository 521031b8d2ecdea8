"""Numeric SQL literals. Rendering a long list as a single expression takes only one JVM call."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_literal(number: float | None) -> str:
    """Render a double as a SQL literal without losing precision."""
    if number is None:
        return "double(NULL)"
    return f"{float(number)!r}D" if math.isfinite(number) else f"double('{number}')"


def double_array(numbers: Iterable[float | None]) -> Column:
    """Build a literal ``array<double>`` column."""
    return F.expr(
        f"CAST(array({', '.join(map(double_literal, numbers))}) AS ARRAY<DOUBLE>)"
    )
