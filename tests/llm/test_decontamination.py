import re
from collections import Counter

import pytest

from riskmart.llm.decontamination import (
    build_benchmark_windows,
    decontaminate,
    find_contamination,
)
from riskmart.operators.frames import create_small_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SCHEMAS,
    collect_sorted,
    documents,
    make_random_text,
)

NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, NUMBER_WORDS_TEXT),
    (9, NUMBER_WORDS_TEXT),
    (9, "Éa b"),
    (2, "?!"),
    (3, None),
    (None, "no name"),
    (4, "la " * 10),
]


def make_benchmark_windows(spark, items=BENCHMARK_ITEMS):
    return build_benchmark_windows(create_small_df(spark, items, SCHEMAS["benchmark"]))


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(text):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item, n = tokenize_words(item), min(len(tokenize_words(item)), 10)
        ngrams = {
            tuple(item[start : start + n]) for start in range(len(item) - n + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + n]) in ngrams
        ):
            hit_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_hits_match_brute_force(spark, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        NUMBER_WORDS_TEXT.upper().replace(" ", ",\n"),
        " ".join(NUMBER_WORDS_TEXT.split()[:9]),
        NUMBER_WORDS_TEXT.replace("six", "6"),
        "ÉA-B and éa b, no_name",
        f"{make_random_text(1, 150_000)} {NUMBER_WORDS_TEXT}",
        "la " * 30_000,
    ]
    results = collect_sorted(
        find_contamination(
            documents(spark, texts), make_benchmark_windows(spark), block_bytes
        )
    )
    assert [(row.n_words, row.n_hit, row["items"]) for row in results] == list(
        map(brute_force, texts)
    )
    assert list(map(tuple, results[-3].hit_spans)) == [(0, 2), (5, 7)]


def test_removes_contaminated_spans_or_documents(spark, either_join):
    texts = [
        f"Keep: {NUMBER_WORDS_TEXT.title()}. This too, Éa  b",
        "…Éa b",
        "(no name)",
        None,
        "Clean, as it was. ",
    ]
    corpus_df = documents(spark, texts)
    windows = make_benchmark_windows(spark)
    assert [
        row.text for row in collect_sorted(decontaminate(corpus_df, windows, "spans"))
    ] == [
        "Keep: . This too, ",
        texts[1],
        "()",
        *texts[3:],
    ]
    assert collect_sorted(decontaminate(corpus_df, windows)) == collect_sorted(
        corpus_df.filter("doc_id IN (1, 3, 4)")
    )
    with pytest.raises(ValueError):
        decontaminate(corpus_df, windows, "lines")


def test_removes_rare_contamination_and_preserves_clean_documents(spark, either_join):
    clean_texts = [None, *(make_random_text(seed, 20) for seed in range(50))]
    results = collect_sorted(
        decontaminate(
            documents(spark, [*clean_texts, f"Keep: {NUMBER_WORDS_TEXT}"]),
            make_benchmark_windows(spark),
            "spans",
        )
    )
    assert [row.text for row in results] == [*clean_texts, "Keep: "]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    rows = [
        (None, "Éa b", "s"),
        (None, "clean", "s"),
        (1, "Éa b", "s"),
        (1, "Éa b", "s"),
        (1, "clean", "s"),
    ]
    result_df = find_contamination(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA), make_benchmark_windows(spark)
    ).select("doc_id", "n_hit")
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [(None, 2), (None, 0), (1, 2), (1, 2), (1, 0)]
    )


def test_empty_benchmark_produces_no_hits(spark):
    result = find_contamination(
        documents(spark, [NUMBER_WORDS_TEXT]), make_benchmark_windows(spark, [])
    ).first()
    assert (result.n_words, result.n_hit, result["items"]) == (12, 0, [])
