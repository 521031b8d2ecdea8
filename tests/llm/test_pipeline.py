import pytest

import corpus_pipeline
from riskmart.llm import queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_random_text,
    add_conflicting_columns,
    write_tables,
)

BENCHMARK_TEXT = make_random_text(100, 15)
CLEAN_TEXTS = [make_random_text(seed, 200) for seed in range(10)]
LONG_TEXT = make_random_text(50, 20_000)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Synthetic low-quality text: all uppercase with excessive punctuation.
    low_quality_text = make_random_text(60, 2000).upper().replace(" ", "!! ")
    texts = [
        *(f"{text}\nShared footer" for text in CLEAN_TEXTS),
        LONG_TEXT,
        f"{LONG_TEXT} more",
        *[CLEAN_TEXTS[3]] * 9,
        f"{make_random_text(70, 100)} {BENCHMARK_TEXT}",
        low_quality_text,
        *EDGE_CASE_TEXTS[:8],
    ]
    rows = [(n, text, None, f"s{n}", len(text or "")) for n, text in enumerate(texts)]
    tables = {
        "documents": [*rows, rows[5]],
        "labels": [(n, 1, 0) for n in range(12)],
        "benchmark": [(0, BENCHMARK_TEXT)],
    }
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), **tables)


def test_each_stage_removes_expected_documents(
    spark, folder, tmp_path, library_encoding
):
    docs_df, ids_by_stage = (
        add_conflicting_columns(queries.table(spark, folder, "documents")),
        [],
    )
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append([row.doc_id for row in collect_sorted(docs_df)])
    assert ids_by_stage == list(
        map(
            sorted,
            (
                [*range(22), 5],
                [*range(12), 5, 21],
                [*range(11), 21],
                range(11),
                range(11),
            ),
        )
    )

    results = collect_sorted(docs_df)
    assert [row.text for row in results] == [
        f"{CLEAN_TEXTS[0]}\nShared footer",
        *CLEAN_TEXTS[1:],
        LONG_TEXT,
    ]
    assert all(
        row.token_ids == library_encoding.encode_ordinary(row.text) for row in results
    )
    assert all(row.lossless and row.n_chars == len(row.text) for row in results)
    assert all(
        row[name] == f"mine: {name}" for row in results for name in CONFLICTING_COLUMNS
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path))
        .select("token_ids")
        .collect()
        == []
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(condition):
        def filter_documents(spark, docs_df, sf_dir):
            calls.append(condition)
            return docs_df.filter(condition)

        return filter_documents

    failing_condition = "assert_true(doc_id < 0) IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", make_filter_stage("doc_id < 4")),
            ("second", make_filter_stage(failing_condition)),
        ],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    corpus_pipeline.STAGES[1] = ("second", make_filter_stage("doc_id > 1"))
    assert [
        row.doc_id
        for row in collect_sorted(corpus_pipeline.run(spark, folder, str(tmp_path)))
    ] == [2, 3]
    assert calls == ["doc_id < 4", failing_condition, "doc_id > 1"]
