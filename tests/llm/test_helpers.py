import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from riskmart.llm import frames
from riskmart.llm.expressions import find_match_spans, prefix_sums
from riskmart.operators.frames import create_small_df
from tests.llm.corpus import collect_sorted, documents, get_executed_plan


def test_prefix_sums_of_short_arrays(spark):
    arrays = [list(range(3, 3 + n)) for n in range(20)]
    df = create_small_df(spark, enumerate(arrays), "doc_id int, numbers array<int>")
    results = collect_sorted(df.withColumn("sums", prefix_sums(F.col("numbers"))))
    assert [row.sums for row in results] == [
        list(accumulate(numbers)) for numbers in arrays
    ]


def test_match_spans_use_code_point_offsets(spark):
    texts = ["", "none", "12", "😀1é22😀😀333", "x9 " * 50_000]
    results = collect_sorted(
        documents(spark, texts).select(
            "doc_id", find_match_spans(F.col("text"), "[0-9]+").alias("it")
        )
    )
    assert [list(map(tuple, row.it)) for row in results] == [
        [(match[0], *match.span()) for match in re.finditer("[0-9]+", text)]
        for text in texts
    ]


def test_lookup_avoids_hot_key_skew_and_preserves_all_rows(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 2)
    df = spark.range(4000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 7 WHEN id < 3990 THEN id END AS k"
    )
    lookup_df = (
        df.where("k < 3500").groupBy("k").count().withColumn("doubled", 2 * F.col("k"))
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_pdf = (
            frames.lookup(df, lookup_df, "k", "count", "id")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(joined_pdf.id) == list(range(4000))
    assert (
        (joined_pdf.doubled == 2 * joined_pdf.k).sum()
        == joined_pdf.doubled.count()
        == 3500
    )
    assert joined_pdf.task.value_counts().max() < 700


def make_keyed_documents(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id AS n", "nullif(id % 1000, 0) AS doc_id", "string(nullif(id, 0)) AS text"
    )
    return df.withColumn("key", frames.document_key("doc_id", "text"))


@pytest.mark.parametrize(
    "every, words, sifted",
    [(20, 1000, True), (20, 2, False), (1, 1000, False)],
    ids=["rare", "filter full", "common"],
)
def test_joins_findings_too_large_to_broadcast(
    spark, monkeypatch, every, words, sifted
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "FILTER_WORDS", words)
    df = make_keyed_documents(spark, 4000)
    joined_df = frames.join_findings(
        df.union(df), df.where(f"n % {every} = 0").selectExpr("key", "-n AS found")
    )
    assert joined_df.columns == ["key", "n", "doc_id", "text", "found"]
    assert ("bit_or" in get_executed_plan(joined_df)) == sifted
    expected = [(n, None if n % every else -n) for n in range(4000) for _ in range(2)]
    assert collect_sorted(joined_df.select("n", "found"), "n") == expected


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    df = make_keyed_documents(spark, 40_000)
    candidates_df, clean_df = frames._split_by_bloom_filter(
        df, df.where("n < 2000"), words=500
    )
    assert 2000 <= candidates_df.count() < 2000 + 0.02 * 38_000
    assert clean_df.where("n < 2000").isEmpty()
