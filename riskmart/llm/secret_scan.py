"""Credential detection in text, using known patterns and randomness tests.

Every long run of encoding characters goes through the tests in :mod:`riskmart.llm.randomness`. A corpus contains
millions of such candidates, and some ordinary strings pass by chance, especially short ones. To control the false
discovery rate, the Benjamini-Hochberg procedure sets a threshold for each encoding and length bucket from all
candidates in the corpus. Calibration takes one pass and shuffles a small histogram; the scan itself needs no shuffle.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.expressions import (
    any_of,
    expand_struct,
    find_all,
    let,
    find_match_spans,
    null_to_empty,
    make_struct,
)
from riskmart.llm.frames import pack, unpack
from riskmart.llm.randomness import run_randomness_tests

SECRET_KINDS = ("assign", "access", "hex", "random")
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = any_of(string.digits + "abcdef") + "{24,}"
_CANDIDATE_PATTERN = any_of(string.ascii_letters + string.digits + "+/-_") + "{16,}"

# A candidate is never reported if its maximum entropy or its randomness p-value is below these limits.
_MIN_BITS = 64
_RANDOMNESS_ALPHA = 1e-4
# P-values are rounded up to a log-scale grid with this many steps per decade; rounding up keeps the procedure valid.
_STEPS_PER_DECADE, _DECADES = 20, 30


def _score_candidate(value: Column) -> Column:
    """Return a candidate's ``stratum`` (encoding and length bucket) and ``evidence`` (-log10 p_ordinary in grid steps)."""

    def build_score(result: Column) -> Column:
        steps = F.floor(
            -F.log10(F.greatest(result["p_ordinary"], F.lit(10.0**-_DECADES)))
            * _STEPS_PER_DECADE
        )
        is_eligible = (result["bits"] >= _MIN_BITS) & (
            result["p_random"] >= _RANDOMNESS_ALPHA
        )
        length_bucket = F.ceil(F.pow(2, F.floor(2 * F.log2(F.length(value))) / 2))
        stratum = F.concat_ws(":", result["encoding"], length_bucket)
        return make_struct(
            stratum=stratum, evidence=F.when(is_eligible, steps).otherwise(0)
        )

    return let(run_randomness_tests(value), build_score)


def calibrate_thresholds(
    documents: DataFrame, false_discovery_rate: float = 0.01, text_column: str = "text"
) -> dict[str, int]:
    """Return the minimum evidence score for a finding in each stratum, omitting strata with no discoveries.

    Every candidate in every row is counted, including duplicates. Null texts have no candidates.
    """
    candidates = documents.select(
        F.explode(find_all(F.col(text_column), _CANDIDATE_PATTERN)).alias("value")
    )
    histogram = (
        candidates.select(expand_struct(_score_candidate(F.col("value"))))
        .groupBy("evidence", "stratum")
        .count()
        .collect()
    )
    totals = Counter()
    cumulative_counts = Counter()
    thresholds = {}
    for _, stratum, count in histogram:
        totals[stratum] += count
    for evidence, stratum, count in sorted(histogram, reverse=True):
        cumulative_counts[stratum] += count
        if (
            10 ** (-evidence / _STEPS_PER_DECADE)
            <= false_discovery_rate * cumulative_counts[stratum] / totals[stratum]
        ):
            thresholds[stratum] = evidence
    return thresholds


def _find_secret_spans(text: Column, thresholds: Mapping[str, int]) -> Column:
    threshold_map = F.create_map(
        *map(F.lit, chain.from_iterable(thresholds.items()))
    ).cast("map<string, bigint>")

    def has_min_assigned_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def meets_threshold(match: Column) -> Column:
        return let(
            _score_candidate(match["value"]),
            lambda score: score["evidence"] >= threshold_map[score["stratum"]],
        )

    def add_kind_rank(rank: int, matches: Column) -> Column:
        return F.transform(
            matches,
            lambda match: make_struct(
                start=match["start"], rank=F.lit(rank), end=match["end"]
            ),
        )

    def resolve_kind(span: Column) -> Column:
        return make_struct(
            kind=F.lit(list(SECRET_KINDS))[span["rank"]],
            start=span["start"],
            end=span["end"],
        )

    has_assignment_operator = text.contains("=") | text.contains(":")
    spans_by_kind = (
        F.filter(
            find_match_spans(
                F.when(has_assignment_operator, text).otherwise(""), _ASSIGNMENT_PATTERN
            ),
            has_min_assigned_length,
        ),
        find_match_spans(text, _ACCESS_KEY_PATTERN),
        find_match_spans(text, _HEX_PATTERN),
        F.filter(find_match_spans(text, _CANDIDATE_PATTERN), meets_threshold),
    )
    return F.transform(
        F.sort_array(
            F.concat(*(add_kind_rank(*pair) for pair in enumerate(spans_by_kind)))
        ),
        resolve_kind,
    )


def find_secrets(
    documents: DataFrame, thresholds: Mapping[str, int], text_column: str = "text"
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each finding, in code points with the end exclusive.

    The kinds are ``assign`` (a value of six or more characters assigned to a name like "password"; the span includes
    the name), ``access`` (a cloud access key), ``hex`` (24 or more hex digits) and ``random`` (a string that meets its
    threshold from :func:`calibrate_thresholds`). Findings of different kinds may overlap; they are ordered by start,
    then by kind as listed. A null or empty text has no findings. Each row is scanned independently and in full.
    """
    packed = pack(documents, text=null_to_empty(text_column))
    return unpack(
        packed.select(
            "*",
            expand_struct(
                make_struct(secrets=_find_secret_spans(F.col("text"), thresholds))
            ),
        ),
        "secrets",
    )
