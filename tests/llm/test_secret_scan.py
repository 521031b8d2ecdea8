import random
import re
import string
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from riskmart.llm import queries, randomness, secret_scan
from riskmart.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_random_text,
    sha256,
    write_tables,
)

# All credentials in this module are synthetic test data; most come from a seeded random generator.
BASE62 = string.ascii_letters + string.digits
HEX = "0123456789abcdef"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def make_random_strings(alphabet, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def known_shapes(text):
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return ",".join(span for *_, span in matches)


def examined(spark, values):
    return [
        row.it
        for row in collect_sorted(
            documents(spark, values).withColumn(
                "it", randomness.run_randomness_tests(F.col("text"))
            )
        )
    ]


def find_random_secrets(spark, values):
    corpus_df = documents(spark, [f"é😀 {value}, so" for value in values])
    results = secret_scan.find_secrets(
        corpus_df, secret_scan.calibrate_thresholds(corpus_df)
    ).collect()
    return {
        row.text[span.start : span.end]
        for row in results
        for span in row.secrets
        if span.kind == "random"
    }


def test_known_pattern_spans_match_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        '😀 PassWord = \'abcdef\' passwd:abcde "API_KEY": "x.y-z_+/=" to\u212aen=abcdef',
        "token=token: abcdefg secret:\nabcdefg",
        f"AKIA{'X' * 15} AKIA{'7' * 16} apikey=AKIA{'0' * 30}",
        f"{'a' * 23} {'b' * 24}G{'C' * 24}",
        f"{make_random_text(1, 100_000)} {'token=abcdef ' * 20_000} {make_random_strings(BASE62, 200_000, 1)[0]}",
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[(n, text, None, None, None) for n, text in enumerate(texts)],
    )
    for row, expected in zip(
        collect_sorted(queries.secret_spans(spark, data_dir)),
        map(known_shapes, texts),
        strict=True,
    ):
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == expected
        )
        assert row[1:5] == (*map(expected.count, REFERENCE_PATTERNS), sha256(expected))


def test_normal_tail_matches_reference_cdf(spark):
    z_scores_df = create_small_df(spark, [(z / 2,) for z in range(-12, 13)], "z double")
    for z, tail in z_scores_df.withColumn(
        "tail", randomness.normal_tail(F.col("z"))
    ).collect():
        assert tail == pytest.approx(NormalDist().cdf(-z), rel=0.003)


def test_infers_smallest_matching_alphabet(spark):
    expected_encodings = {
        "0123": "decimal",
        "12AF": "hex",
        "xyz": "letters",
        "XY27": "base32",
        "x9": "base36",
        "aB": "base62",
    }
    expected_encodings |= {
        "a/B": "base64",
        "a_B-": "base64url",
        "a/_": None,
        "": None,
        "7": "decimal",
    }
    assert [
        result and result.encoding for result in examined(spark, expected_encodings)
    ] == list(expected_encodings.values())


@pytest.mark.parametrize("alphabet", [HEX, BASE62])
def test_random_string_rejection_rate_is_consistent_with_significance_level(
    spark, alphabet
):
    p_values = [
        result.p_random
        for result in examined(spark, make_random_strings(alphabet, 40, 2000))
    ]
    assert 0.01 < sum(p < 0.05 for p in p_values) / 2000 < 0.06


def test_randomness_tests_reject_biased_alternating_and_ascending_strings(spark):
    biased = make_random_strings("0f7f8", 48, 1)[0]
    alternating = "08192a3b4c5d6e7f" * 3
    ascending = HEX * 3
    assert all(
        result.p_random < 1e-4
        for result in examined(spark, [biased, alternating, ascending])
    )


def test_detects_keys_among_identifiers_with_high_precision_and_recall(spark):
    rng = random.Random(5)
    words = "get set user name file buffer index count value request handler config max window query block".split()
    identifiers = [
        separator.join(map(convert_case, rng.choices(words, k=rng.randint(4, 8))))
        for separator, convert_case in (
            ("", str.lower),
            ("", str.title),
            ("_", str.upper),
            ("/", str.lower),
            ("2", str.title),
        )
        for _ in range(400)
    ]
    keys = {
        *make_random_strings(BASE62, 32, 100),
        *make_random_strings(BASE62 + "+/", 44, 100),
        *make_random_strings(HEX.upper(), 64, 100),
    }
    detected = find_random_secrets(
        spark, [*identifiers, *make_random_strings(string.digits, 16, 100), *keys]
    )
    assert len(detected & keys) >= 0.95 * len(keys)
    assert len(detected - keys) <= 0.01 * len(detected)


def test_thresholds_correct_for_multiple_comparisons_by_length(spark):
    short_strings = make_random_strings(string.ascii_lowercase, 22, 40)
    long_strings = make_random_strings(string.ascii_lowercase, 80, 1)
    most_significant = min(
        zip(
            (result.p_ordinary for result in examined(spark, short_strings)),
            short_strings,
        )
    )[1]
    words = [make_random_text(seed, 11).replace(" ", "")[:22] for seed in range(1000)]
    assert find_random_secrets(spark, [most_significant, *long_strings]) == {
        most_significant,
        *long_strings,
    }
    assert find_random_secrets(spark, [most_significant, *long_strings, *words]) == {
        *long_strings
    }
