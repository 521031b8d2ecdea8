"""Shared test helpers for Spark sessions, test tables and result comparison."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskmart.operators.frames import create_small_df
from riskmart.session import build_session
from riskmart.sources.extracts import SOURCE_SCHEMAS


def get_local_session() -> SparkSession:
    spark = build_session(
        "riskmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling omitted columns with null."""
    schema = SOURCE_SCHEMAS[table_name]
    return create_small_df(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def write_source_file(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write source table rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[table_name])),
        path,
    )


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query against the source tables in a folder."""
    with duckdb.connect() as connection:
        for table_name in SOURCE_SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        (value is None, "" if value is None else str(value))
        for value in row
        if not isinstance(value, float)
    )
    return non_float_key, tuple(
        round(value, 6) for value in row if isinstance(value, float)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row[:3]}"


def pairwise_auc(scores, labels) -> float | None:
    """Compute AUC by comparing the scores of every pair of defaulted and non-defaulted loans."""
    scores = np.asarray(scores)
    is_bad = np.asarray(labels, dtype=bool)
    if is_bad.all() or not is_bad.any():
        return None
    return float((np.sign(scores[is_bad, None] - scores[None, ~is_bad]).mean() + 1) / 2)
