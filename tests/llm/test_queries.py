"""Test invariants shared by all reports and operators."""

import duckdb
import pytest
from pyspark.sql import functions as F

from riskmart.llm import (
    bpe,
    decontamination,
    line_dedup,
    quality,
    queries,
    queries_sql,
    secret_scan,
    sharding,
    simhash,
    token_counts,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    get_executed_plan,
    make_random_text,
    add_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_table, get_data_folder

REFERENCE_SQL = {
    queries.url_verdicts: queries_sql.URL_RULE_MATCHES,
    queries.boilerplate_removal: queries_sql.BOILERPLATE_REMOVAL,
    queries.quality_verdicts: queries_sql.QUALITY_BASE_COUNTS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
}
NATIVE_QUERIES = [*REFERENCE_SQL, queries.balanced_shards, queries.secret_spans]
PYTHON_UDF_QUERIES = [
    queries.bpe_round_trip,
    queries.simhash_groups,
    queries.line_token_counts,
]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    texts = list(enumerate(EDGE_CASE_TEXTS * 9))
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (n, text, None, f"s{n % 10}" if n % 7 else None, None) for n, text in texts
        ],
        labels=[(0, 1, 0), (8, 1, None), (9, None, None), (500, 1, 0)],
        benchmark=[(n % 5, text) for n, text in texts[:9]],
        pages=[
            (n, text and f"http://{text}.org/{text}", text) for n, text in texts[:12]
        ],
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_report_matches_reference_sql(spark, odd_folder, tables, query):
    data_dir = odd_folder if tables == "odd" else get_data_folder(tables)
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_table(query(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + PYTHON_UDF_QUERIES, ids=lambda query: query.__name__
)
def test_report_on_empty_tables_is_empty_and_avoids_expensive_operators(
    spark, tmp_path, query
):
    report_df = query(spark, write_tables(spark, tmp_path))
    plan = get_executed_plan(report_df)
    assert report_df.collect() == []
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert query in PYTHON_UDF_QUERIES or "Python" not in plan


def windows(df):
    return decontamination.build_benchmark_windows(
        df.filter("doc_id = 0"), id_column="doc_id"
    )


OPERATORS = {
    "n_lines": lambda df, _: line_dedup.remove_boilerplate(df, min_sites=2),
    "kept": lambda df, _: quality.score_quality(
        df, quality.fit_ratios(df, quality.sample_trusted_documents(df, df))
    ),
    "slot": lambda df, _: sharding.assign_shards(df, 2),
    "token_ids": bpe.round_trip,
    "n_hit": lambda df, _: decontamination.find_contamination(df, windows(df)),
    "sections": lambda df, vocabulary: token_counts.attribute_tokens(
        df, vocabulary, token_counts.line_sections("text")
    ),
    "secrets": lambda df, _: secret_scan.find_secrets(
        df, secret_scan.calibrate_thresholds(df)
    ),
    "fingerprint": lambda df, _: simhash.drop_near_duplicates(df),
}


@pytest.mark.parametrize("output", OPERATORS)
def test_conflicting_columns_are_preserved_or_overwritten(spark, vocabulary, output):
    df = add_conflicting_columns(
        documents(
            spark, [f"menu\n{make_random_text(seed, 30)}" for seed in range(3)]
        ).coalesce(1)
    )
    result_df = OPERATORS[output](df.withColumn(output, F.lit("stale")), vocabulary)
    results = result_df.collect()
    assert (
        result_df.columns[: len(df.columns)] == df.columns
        and result_df.columns.count(output) == 1
    )
    assert len(results) == 3 and all(
        row[name] == f"mine: {name}" for row in results for name in CONFLICTING_COLUMNS
    )
    assert (results[0][output] == "stale") == (output == "fingerprint")
