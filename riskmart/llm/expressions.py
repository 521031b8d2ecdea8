"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(characters: str) -> str:
    """Build a regex class of ASCII characters. Listing each one allows a single table lookup; ranges are much slower."""
    return (
        "["
        + "".join(
            char if char.isalnum() else rf"\x{ord(char):02X}" for char in characters
        )
        + "]"
    )


def none_of(characters: str) -> str:
    """Build the negation of the :func:`any_of` character class."""
    return "[^" + any_of(characters)[1:]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    A plain column is not enough: Spark may inline it into a lambda and re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(record: Column) -> Column:
    """Expand a struct's fields into columns, evaluating it once per row regardless of downstream filters."""
    return F.inline(F.array(record))


def make_struct(**fields: Column) -> Column:
    """Build a struct from the named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(numbers: Column, dtype: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(numbers, F.lit(0).cast(dtype), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums by stride doubling; appending one at a time would be quadratic."""

    def add_stride(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return let(
        numbers,
        lambda items: F.aggregate(
            index_range(F.length(F.bin(F.size(items)))), items, add_stride
        ),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return :func:`find_all` matches as structs of ``value``, ``start`` and ``end`` in code points, end exclusive.

    The pattern must not match the empty string.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_offsets = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.zip_with(
            matches,
            F.when(F.size(matches) > 0, end_offsets).otherwise(F.array()),
            lambda value, end: make_struct(
                value=value, start=end - F.length(value), end=end
            ),
        )

    return let(find_all(text, pattern), to_spans)


def constant_array(values: Sequence, dtype: str) -> Column:
    """Build a large array literal of numbers or comma-free strings, sent to Spark as one string and constant-folded."""
    items = (
        F.split(F.lit(",".join(map(str, values))), ",") if len(values) else F.array()
    )
    return items.cast(f"array<{dtype}>")
