"""Quality filtering by the likelihood ratio of hashed n-grams, after Xie et al., "Data Selection for Language Models
via Importance Resampling" (2023).

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is fitted on trusted
texts and another on the full raw corpus. A document's score is the mean log-likelihood ratio of its n-grams. Counting
shuffles one row per bucket per task, and scoring requires no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.expressions import (
    any_of,
    constant_array,
    expand_struct,
    find_all,
    index_range,
    let,
    none_of,
    null_to_empty,
    make_struct,
)
from riskmart.llm.frames import pack, unpack
from riskmart.session import materialize, parallel_map

# A token is a run of ASCII punctuation or of other non-whitespace. Case is preserved, as all caps is a quality signal.
_TOKEN_PATTERN = (
    f"{none_of(string.whitespace + string.punctuation)}+|{any_of(string.punctuation)}+"
)
_WORD_PATTERN = f"{none_of(string.whitespace)}+"
_SYMBOL_PATTERN = any_of("#*$%&|<>")
_REPEAT_WINDOW = 5
# At most 1 / fraction distinct texts can exceed this fraction of the rows, which bounds the broadcast size.
_MAX_DUPLICATE_FRACTION = 1e-5
# Log ratios are stored as fixed-point integers at this scale, so a document's sum is exact on every machine.
_UNITS_PER_NAT = 10_000

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class NgramRatios:
    """ln(trusted probability / raw probability) for each hash bucket, scaled by 10,000."""

    weights: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of a text's n-grams in nats, or null if it has no n-grams."""
        weights = constant_array(self.weights, "bigint")

        def mean_log_ratio(hashes: Column) -> Column:
            def add_weights(acc: Column, i: Column) -> Column:
                unigram, bigram = ngram_buckets(
                    hashes[i], F.get(hashes, i + 1), len(self.weights)
                )
                return acc + weights[unigram] + weights[bigram]

            weight_sum = F.aggregate(
                index_range(F.size(hashes)), F.lit(0).cast("long"), add_weights
            )
            return F.try_divide(weight_sum / _UNITS_PER_NAT, 2 * F.size(hashes))

        return let(
            F.transform(find_all(text, _TOKEN_PATTERN), lambda token: F.hash(token)),
            mean_log_ratio,
        )


def ngram_buckets(
    token_hash: Column, next_hash: Column, buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram buckets. ``next_hash`` is null for the last token of a text."""
    bigram_hash = F.shiftrightunsigned(token_hash, 9).bitwiseXOR(
        F.coalesce(next_hash, F.lit(0))
    )
    return F.pmod(token_hash, buckets), F.pmod(bigram_hash, buckets)


def sample_trusted_documents(
    documents: DataFrame,
    trusted_ids: DataFrame,
    most: int = 100_000,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the documents with a trusted ID, limited to the ``most`` IDs with the smallest hashes.

    The limit keeps the IDs small enough to broadcast, so the join does not shuffle document text.
    """
    ids = materialize(trusted_ids.select(id_column).distinct())
    unit_hash = F.xxhash64(id_column) / 2.0**64 + 0.5
    # Pre-filter to the IDs likely to be sampled, because the ranking runs in a single task.
    sampled_ids = materialize(
        ids.filter(unit_hash * ids.count() <= 2 * most + 100)
        .orderBy(unit_hash, id_column)
        .limit(most)
    )
    return documents.join(F.broadcast(sampled_ids), id_column, "left_semi")


def _count_ngram_buckets(texts: DataFrame, buckets: int) -> list[int]:
    hashed = texts.withColumn("digest", F.xxhash64("text"))
    duplicate_counts = materialize(hashed.groupBy("digest").count().filter("count > 1"))
    heavy_hitters = F.broadcast(
        duplicate_counts.filter(
            F.col("count") > _MAX_DUPLICATE_FRACTION * texts.count()
        )
    )
    weighted = hashed.join(heavy_hitters, "digest", "left").withColumn(
        "weight", 1 / F.coalesce("count", F.lit(1))
    )
    tokenized = weighted.select(
        "weight",
        expand_struct(make_struct(tokens=find_all(F.col("text"), _TOKEN_PATTERN))),
    )
    tokens = tokenized.select("*", F.posexplode("tokens").alias("i", "token"))
    next_token = F.get("tokens", F.col("i") + 1)
    bucket_cols = ngram_buckets(
        F.hash("token"), F.when(next_token.isNotNull(), F.hash(next_token)), buckets
    )
    ngrams = tokens.select("weight", F.explode(F.array(*bucket_cols)).alias("bucket"))
    counts = dict(ngrams.groupBy("bucket").sum("weight").collect())
    return [round(counts.get(bucket, 0)) for bucket in range(buckets)]


def fit_ratios(
    corpus: DataFrame,
    trusted: DataFrame,
    buckets: int = 16_384,
    smoothing: float = 4.0,
    text_column: str = "text",
) -> NgramRatios:
    """Fit the raw and trusted multinomials on all rows and return their log ratios. Null texts have no n-grams.

    A text whose duplicates exceed 1 in 100,000 rows is counted once. Otherwise its n-grams would skew the raw
    distribution and it would be rejected just for being frequent. The trusted multinomial is shrunk towards the raw one
    by ``smoothing`` pseudo-counts per bucket, so a small trusted set gives log ratios near 0 instead of noise, and an
    empty one gives 0.
    """
    text_dfs = (
        texts.select(F.col(text_column).alias("text")) for texts in (corpus, trusted)
    )
    raw_counts, trusted_counts = parallel_map(
        corpus.sparkSession,
        lambda texts: _count_ngram_buckets(texts, buckets),
        text_dfs,
    )
    smoothed_raw = [count + 1 for count in raw_counts]
    n_raw = sum(smoothed_raw)
    n_trusted = sum(trusted_counts)
    prior = smoothing * buckets
    ratios = (
        (count * n_raw / raw_count + prior) / (n_trusted + prior)
        for count, raw_count in zip(trusted_counts, smoothed_raw)
    )
    return NgramRatios(
        tuple(round(math.log(ratio) * _UNITS_PER_NAT) for ratio in ratios)
    )


def _count_duplicates(items: Column) -> Column:
    return let(items, lambda values: F.size(values) - F.size(F.array_distinct(values)))


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by their key first."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: key(entry).isin(
                *(key(F.get(ordered, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(F.sort_array(entries), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Window text is compared only when the hashes match."""

    def hash_windows(hashes: Column) -> Column:
        starts = index_range(F.size(hashes) - (_REPEAT_WINDOW - 1))
        return F.transform(
            starts,
            lambda start: F.hash(*(hashes[start + i] for i in range(_REPEAT_WINDOW))),
        )

    def extract_window(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return make_struct(
            window=F.array_join(F.slice(words, start + 1, _REPEAT_WINDOW), " "),
            start=start,
        )

    def count_covered_words(hashes: Column) -> Column:
        hash_and_start = F.transform(
            hashes, lambda value, start: F.shiftleft(value.cast("long"), 32) + start
        )
        candidates = F.transform(
            _find_duplicate_entries(
                hash_and_start, lambda entry: F.shiftright(entry, 32)
            ),
            extract_window,
        )
        starts = _find_duplicate_entries(candidates, lambda entry: entry["window"])[
            "start"
        ]
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + (_REPEAT_WINDOW - 1))
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    window_hashes = let(F.transform(words, lambda word: F.hash(word)), hash_windows)
    return let(
        window_hashes,
        lambda hashes: F.when(
            _count_duplicates(hashes) > 0, count_covered_words(hashes)
        ).otherwise(0),
    )


def base_counts(text: Column) -> Column:
    """Return a struct with the ``BASE_COUNTS`` of a text.

    The fields count words, code points in words, characters in ``#*$%&|<>``, non-blank lines that duplicate an earlier
    line, and words covered by five-word windows that occur more than once.
    """

    def compute_counts(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            _count_duplicates(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
            ),
            _count_repeated_words(words),
        )
        return make_struct(
            **{
                name: value.cast("long")
                for name, value in zip(BASE_COUNTS, counts, strict=True)
            }
        )

    return let(find_all(text, _WORD_PATTERN), compute_counts)


def score_quality(
    documents: DataFrame,
    ratios: NgramRatios,
    min_score: float = -0.2,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``log_ratio`` columns to every document.

    A document fails the base rules if it is too short or too repetitive. Otherwise it is kept if its ``log_ratio`` is
    at least ``min_score``. Text that is equally likely under both models scores 0, so the default threshold rejects
    only on evidence of low quality. A null or blank text has zero counts and a null score, and is not kept. Each row
    is scored independently on its full text, so duplicate rows get identical results.
    """
    text = F.col("text")
    with_counts = pack(documents, text=null_to_empty(text_column)).select(
        "*", expand_struct(base_counts(text))
    )
    scored = with_counts.select(
        "*", expand_struct(make_struct(log_ratio=ratios.score(text)))
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    is_kept = ~base_failed & F.coalesce(F.col("log_ratio") >= min_score, F.lit(False))
    return unpack(
        scored,
        *BASE_COUNTS,
        base_failed=base_failed,
        kept=is_kept,
        log_ratio=F.col("log_ratio"),
    )
