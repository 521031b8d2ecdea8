import math
import re
from collections import Counter
from itertools import chain, pairwise

import pytest
from pyspark.sql import functions as F

from riskmart.llm import quality, queries
from riskmart.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    read_source_rows,
    documents,
    get_executed_plan,
    make_random_text,
)
from tests.support import get_data_folder

NEUTRAL_RATIOS = quality.NgramRatios((0,))


def brute_force_counts(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for i in range(5)
            }
        ),
    )


def test_base_counts_match_brute_force(spark):
    # This many n-grams will produce some 32-bit hash collisions.
    long_text = f"{make_random_text(1, 20)} {make_random_text(2, 300_000)}\n{make_random_text(1, 20)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a#b *$%&|<>\nx\n \nx\n \nx\r",
        "a b c d e f a b c d e",
        "x " * 50_000,
        long_text,
    ]
    scored_rows = collect_sorted(
        quality.score_quality(documents(spark, texts), NEUTRAL_RATIOS)
    )
    assert [
        tuple(row[name] for name in quality.BASE_COUNTS) for row in scored_rows
    ] == list(map(brute_force_counts, texts))
    assert [(row.kept, row.log_ratio) for row in scored_rows[:4]] == [(False, None)] * 4


def test_base_rules_at_threshold_boundaries(spark):
    def make_text_with_repeated_ngram(n_words):
        return f"a b c d e {' '.join(f'w{n}' for n in range(n_words - 10))} a b c d e"

    texts = [
        make_random_text(1, 9),
        make_random_text(1, 10),
        make_text_with_repeated_ngram(49),
        make_text_with_repeated_ngram(50),
    ]
    scored_rows = collect_sorted(
        quality.score_quality(documents(spark, texts), NEUTRAL_RATIOS)
    )
    assert [(row.base_failed, row.kept) for row in scored_rows] == [
        (True, False),
        (False, True),
    ] * 2


def test_score_is_mean_log_ratio_of_target_and_raw_multinomials(spark):
    texts = [
        make_random_text(1, 40),
        make_random_text(2, 60),
        "BUY!! NOW!! " * 9,
        "one, two",
    ]
    token_pairs = [
        (n, *pair)
        for n, text in enumerate(texts)
        for pair in pairwise([*re.findall(r"\w+|[!,]+", text), None])
    ]
    bucket_columns = quality.ngram_buckets(
        F.hash("a"), F.when(F.isnotnull("b"), F.hash("b")), 64
    )
    buckets_by_doc = [[] for _ in texts]
    for n, *buckets in (
        create_small_df(spark, token_pairs, "n int, a string, b string")
        .select("n", *bucket_columns)
        .collect()
    ):
        buckets_by_doc[n] += buckets
    raw_counts = Counter(chain(range(64), *buckets_by_doc))
    target_counts = Counter(chain(*buckets_by_doc[:2]))

    def log_ratio(bucket):
        p_raw = raw_counts[bucket] / raw_counts.total()
        return math.log(
            (target_counts[bucket] + 32 * p_raw) / (target_counts.total() + 32) / p_raw
        )

    corpus_df = documents(spark, [*texts, None])
    ratios = quality.fit_ratios(
        corpus_df, corpus_df.filter("doc_id < 2"), buckets=64, smoothing=0.5
    )
    scores = [
        row.log_ratio
        for row in collect_sorted(quality.score_quality(corpus_df, ratios))
    ]
    assert scores[:4] == pytest.approx(
        [
            sum(map(log_ratio, doc_buckets)) / len(doc_buckets)
            for doc_buckets in buckets_by_doc
        ],
        abs=1e-4,
    )


def test_duplicate_documents_do_not_change_fitted_ratios(spark):
    texts = [make_random_text(seed, 40) for seed in range(5)]
    trusted_df = documents(spark, texts[:3])
    baseline, with_duplicates = (
        quality.fit_ratios(documents(spark, raw_texts), trusted_df)
        for raw_texts in (texts, texts + texts[4:] * 999)
    )
    assert baseline == with_duplicates


def test_only_base_rules_apply_without_trusted_documents(spark):
    corpus_df = documents(spark, [make_random_text(1, 40), "short"])
    ratios = quality.fit_ratios(corpus_df, corpus_df.limit(0))
    assert [
        (row.log_ratio, row.kept)
        for row in collect_sorted(quality.score_quality(corpus_df, ratios))
    ] == [(0, 1), (0, 0)]


def test_trusted_sample_is_bounded_and_deterministic(spark):
    corpus_df = documents(spark, map(str, range(30)))
    first, second = (
        collect_sorted(quality.sample_trusted_documents(corpus_df, ids_df, most=7))
        for ids_df in (corpus_df, corpus_df.union(corpus_df))
    )
    assert len(first) == 7 and first == second


def test_predictions_agree_with_held_out_labels(spark):
    corpus_df, labels_df = (
        queries.table(spark, get_data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    scored_df = quality.score_quality(
        corpus_df,
        queries.fit_quality_ratios(corpus_df, labels_df.filter("doc_id % 2 = 0")),
    )
    predictions = {
        row.doc_id: row.kept
        for row in scored_df.filter("NOT base_failed AND doc_id % 2 = 1").collect()
    }
    confusion_matrix = Counter(
        (row["quality"], predictions.get(row["doc_id"]))
        for row in read_source_rows("labels", "sf0.01")
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[1, False] == 0
    assert (
        confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )
    assert "Exchange" not in get_executed_plan(scored_df)
