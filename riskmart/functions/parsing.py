"""Strict parsers for string columns in the extracts. Unparseable values become null.

Spark's casts are too permissive (``NaN``, ``1d``, ``2024-3``), so values are validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FIRST_OF_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-01\z"


def read_float(text: Column) -> Column:
    """Parse text to the nearest 32-bit float, or null if it is non-numeric or overflows."""
    value = text.try_cast("float")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def read_int(text: Column) -> Column:
    """Parse text as a 32-bit int, truncating any fraction. Return null if it is non-numeric or overflows."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double").try_cast("int"))


def parse_number(text: Column, data_type: str) -> Column:
    """Parse text as an ``"int"`` or a ``"float"``."""
    return {"int": read_int, "float": read_float}[data_type](text)


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_first_of_month(text: Column) -> Column:
    """Check whether the text is a valid first-of-month date. The suffix predicate can be pushed down to Parquet."""
    return text.endswith("-01") & text.rlike(_FIRST_OF_MONTH_PATTERN)
