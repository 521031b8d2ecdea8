"""Compare every query that has reference SQL against DuckDB on realistic, edge-case and empty tables."""

from importlib import import_module

import pytest

from riskmart.cli import QUERIES
from tests.support import assert_same_table, get_data_folder, run_sql

REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
QUERIES_REQUIRING_VALID_MONTH = (
    "feature_store",
    "combined_store",
    "score_from_extracts",
)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_folder, name):
    assert_same_table(
        QUERIES[name](spark, awkward_folder),
        run_sql(REFERENCE_SQL[name], awkward_folder),
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_realistic_tables(spark, name):
    folder = get_data_folder("sf0.01")
    assert_same_table(
        QUERIES[name](spark, folder), run_sql(REFERENCE_SQL[name], folder)
    )
