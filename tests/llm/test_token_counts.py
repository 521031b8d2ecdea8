import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from riskmart.llm import queries, token_counts
from riskmart.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    read_source_rows,
    documents,
    make_random_text,
)
from tests.support import get_data_folder

SECTIONED_DOCUMENTS_SCHEMA = (
    "doc_id int, text string, given array<struct<name: string, start: int, end: int>>"
)


def get_token_char_indices(encoding, text):
    byte_to_char_index = [
        char_index
        for char_index, character in enumerate(text)
        for _ in character.encode()
    ]
    byte_offsets = accumulate(
        map(len, encoding.decode_tokens_bytes(encoding.encode_ordinary(text))),
        initial=0,
    )
    return [
        sorted(set(byte_to_char_index[start:end]))
        for start, end in pairwise(byte_offsets)
    ]


def brute_force_token_counts(token_spans, start, end, rule):
    def is_in_section(char_index):
        return (start or 0) <= char_index < (10**9 if end is None else end)

    select_indices = {
        "first": lambda span: span[:1],
        "last": lambda span: span[-1:],
        "majority": lambda span: [span[(len(span) - 1) // 2]],
        "proportional": lambda span: span,
    }[rule]
    token_count = sum(
        sum(map(is_in_section, select_indices(span))) / len(select_indices(span))
        for span in token_spans
    )
    return pytest.approx(token_count), sum(
        any(map(is_in_section, span)) and not all(map(is_in_section, span))
        for span in token_spans
    )


@pytest.mark.parametrize("rule", token_counts.CROSSING_RULES)
def test_counts_for_arbitrary_sections_match_brute_force(
    spark, vocabulary, library_encoding, rule
):
    rng = random.Random(1)
    bounds = [None, *range(-2, 45)]
    texts = [*EDGE_CASE_TEXTS, "internationalization wonderful characterization"]
    rows = [
        (n, text, [(None, *rng.choices(bounds, k=2)) for _ in range(60)])
        for n, text in enumerate(texts)
    ]
    corpus_df = create_small_df(
        spark, [*rows, (98, "text", None), (99, "text", [])], SECTIONED_DOCUMENTS_SCHEMA
    ).coalesce(1)
    for row in collect_sorted(
        token_counts.attribute_tokens(corpus_df, vocabulary, F.col("given"), rule)
    ):
        token_spans = get_token_char_indices(library_encoding, row.text or "")
        assert row.n_tokens == len(token_spans)
        expected = [
            brute_force_token_counts(token_spans, section.start, section.end, rule)
            for section in row.given or []
        ]
        assert [
            (section.tokens, section.crossing) for section in row.sections
        ] == expected


def test_line_sections_exactly_cover_edge_case_and_very_long_texts(spark, vocabulary):
    texts = [
        make_random_text(1, 250_000).replace(" ba ", "\n"),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    corpus_df = documents(spark, texts).coalesce(1)
    for row in collect_sorted(
        token_counts.attribute_tokens(
            corpus_df, vocabulary, token_counts.line_sections("text")
        )
    ):
        text = row.text or ""
        assert [
            text[line.start : line.end].removesuffix("\n") for line in row.sections
        ] == text.split("\n")
        assert sum(line.tokens for line in row.sections) == row.n_tokens


def test_token_spanning_two_fields_is_counted_once(spark, vocabulary):
    records_df = create_small_df(
        spark, [("inter", None, "national")], "title string, note string, text string"
    )
    concatenated_df = token_counts.join_fields(
        records_df, ["title", "note", "text"], separator=""
    )
    row = token_counts.attribute_tokens(
        concatenated_df, vocabulary, F.col("sections")
    ).first()
    assert (row.text, row.n_tokens) == ("international", 1)
    assert list(map(tuple, row.sections)) == [
        ("title", 0, 5, 0, 1),
        ("note", 5, 5, 0, 0),
        ("text", 5, 13, 1, 1),
    ]


def test_line_token_counts_sum_to_source_document_totals(spark, library_encoding):
    totals = Counter()
    for line in queries.line_token_counts(spark, get_data_folder("sf0.001")).collect():
        totals[line.doc_id] += line.n_tokens
    encode = library_encoding.encode_ordinary
    assert totals == {
        row["doc_id"]: len(encode(row["text"])) for row in read_source_rows("documents")
    }
