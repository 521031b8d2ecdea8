import os
import random
import sys
import unicodedata
from itertools import pairwise, product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmart.llm import bpe, queries
from riskmart.llm.transducer import StreamDecoder, Transducer
from riskmart.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    read_source_rows,
    documents,
    make_random_text,
    sha256,
)
from tests.support import get_data_folder

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
TEXTS = [text or "" for text in EDGE_CASE_TEXTS]
hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


def assert_encoding_matches_reference(tokens, texts, **options):
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    actual = Transducer(tokens, bpe.SPLIT_PATTERN, **options).encode(texts).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual, strict=True)
        if ids != reference.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize(
    "ranks_file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_encoding_matches_tiktoken(ranks_file):
    tokens = bpe.Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/{ranks_file}").tokens
    runs = [
        character * n for character in "a-=0 é\n" for n in (2, 3, 31, 64, 65, 257, 1001)
    ]
    assert_encoding_matches_reference(
        tokens, [*TEXTS, *runs, make_random_text(1, 500).replace(" ", "")]
    )


def test_pretokenization_matches_tiktoken_across_unicode_scripts(vocabulary):
    assigned = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    characters = [*assigned[:12_000], *assigned[12_000::20]]
    assert_encoding_matches_reference(
        vocabulary.tokens, [f"a{c}'s {c}1  {c}" for c in characters]
    )


@pytest.mark.parametrize("seed", range(20))
def test_respects_arbitrary_merge_order_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    merged_tokens = rng.sample(
        [bytes(letters) for n in (2, 3, 4, 5) for letters in product(b"ab", repeat=n)],
        25,
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 24))) for _ in range(200)]
    assert_encoding_matches_reference(BYTE_TOKENS + merged_tokens, texts)


@pytest.mark.parametrize("most_arcs", [32, 512], ids=["alone", "abreast"])
def test_arc_cache_eviction_mid_piece_preserves_encoding(vocabulary, most_arcs):
    texts = [*TEXTS, make_random_text(2, 300), make_random_text(3, 99).replace(" ", "")]
    assert_encoding_matches_reference(vocabulary.tokens, texts, most_arcs=most_arcs)


def test_very_long_words_in_normal_text_match_tiktoken(vocabulary):
    words = [
        "".join(random.Random(1).choices("ACGT", k=200_000)),
        "é" * 50_000,
        "7" * 50_001,
    ]
    assert_encoding_matches_reference(
        vocabulary.tokens,
        [
            f"{make_random_text(5, 100)} {word} {make_random_text(6, 9)}"
            for word in words
        ],
    )


@hypothesis_settings
@given(
    st.lists(st.sampled_from([*"aé€😀".encode(), 0xC0, 0xE0, 0xED, 0xF4, 0xFF])),
    st.sets(st.integers(0, 30)),
)
def test_stream_decoding_is_independent_of_chunk_boundaries(ids, boundaries):
    decoder = StreamDecoder(BYTE_TOKENS)
    chunks = [
        decoder.feed(ids[start:end])
        for start, end in pairwise([0, *sorted(boundaries), None])
    ]
    assert "".join([*chunks, decoder.finish()]) == bytes(ids).decode(errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = StreamDecoder(BYTE_TOKENS)
    assert [decoder.feed([byte]) for byte in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]


def test_encode_decode_round_trip_preserves_documents(
    spark, vocabulary, library_encoding
):
    texts = [*EDGE_CASE_TEXTS, make_random_text(4, 250_000), *EDGE_CASE_TEXTS]
    actual = collect_sorted(
        bpe.decode(
            bpe.encode(documents(spark, texts).coalesce(1), vocabulary), vocabulary
        )
    )
    assert [row.token_ids for row in actual] == [
        library_encoding.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in actual] == [text or "" for text in texts]


def test_invalid_ids_and_bytes_decode_to_replacement_characters(spark, vocabulary):
    a_id, lead_byte_id = (vocabulary.tokens.index(token) for token in (b"a", b"\xc3"))
    ids_df = create_small_df(
        spark,
        enumerate([None, [a_id, None, -5, 10**6], [a_id, lead_byte_id]]),
        "doc_id int, token_ids array<int>",
    )
    assert [row.decoded for row in collect_sorted(bpe.decode(ids_df, vocabulary))] == [
        "",
        "a���",
        "a�",
    ]
    assert (
        bpe.round_trip(spark.sql("SELECT string(X'61FF') AS text"), vocabulary)
        .first()
        .decoded
        == "a�"
    )


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError):
        bpe.Vocabulary(tuple(BYTE_TOKENS[1:]))


def test_source_document_digests_match_reference(spark, library_encoding):
    def compute_expected_digests(row):
        ids = library_encoding.encode_ordinary(row["text"])
        return (
            row["doc_id"],
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(row["text"]),
        )

    actual = queries.bpe_round_trip(spark, get_data_folder("sf0.001")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        map(compute_expected_digests, read_source_rows("documents"))
    )
