"""Helpers for passing input columns through an operator and for joining on skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.expressions import make_struct
from riskmart.session import materialize

# Broadcast limits per join: rows for a narrow lookup table, and bytes for per-document findings.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 8 << 20
_FINDING_BYTES = 64
# Maximum Bloom filter size in 64-bit words. The false positive rate is 1% at 4 keys per word and 15% at 16.
FILTER_WORDS = 1 << 21
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 16
_PUT_AWAY = "input_"


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def pack(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add working columns, prefixing the input columns to avoid name collisions."""
    inputs = (_quoted_col(name).alias(_PUT_AWAY + name) for name in df.columns)
    return df.select(
        *inputs, *(value.alias(name) for name, value in working_columns.items())
    )


def unpack(packed: DataFrame, *names: str, **result_columns: Column) -> DataFrame:
    """Restore the columns prefixed by :func:`pack` and append the results, which replace inputs of the same name."""
    inputs = [
        (name.removeprefix(_PUT_AWAY), _quoted_col(name))
        for name in packed.columns
        if name.startswith(_PUT_AWAY)
    ]
    columns = [
        *inputs,
        *((name, F.col(name)) for name in names),
        *result_columns.items(),
    ]
    return packed.select(
        *{name.lower(): value.alias(name) for name, value in columns}.values()
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Sorts by ``id``, nulls last."""
    return make_struct(
        unnamed=F.isnull(id_column),
        id=F.col(id_column),
        text_hash=F.xxhash64(text_column),
    )


def lookup(
    df: DataFrame, table: DataFrame, key: str, weight: str, spread: str
) -> DataFrame:
    """Left-join a materialized ``table`` with one row per key to ``df``, whose join key may be heavily skewed.

    The table's ``weight`` column holds each key's row count in ``df`` and is not returned. A table of up to
    ``BROADCAST_ROWS`` rows is broadcast in full. Otherwise only hot keys, those in more than ``1 / BROADCAST_ROWS`` of
    the rows, are broadcast, which stays within the same limit. The remaining keys use a shuffle join, in which the
    already matched rows are salted by their ``spread`` column. The table must therefore include every hot key, even
    one whose values are all null.
    """
    n_keys, n_rows = table.agg(F.count("*"), F.sum(weight)).first()
    if n_keys <= BROADCAST_ROWS:
        return df.join(F.broadcast(table.drop(weight)), key, "left")
    value_columns = [name for name in table.columns if name not in (key, weight)]
    hot_keys = table.filter(F.col(weight) > n_rows / BROADCAST_ROWS).select(
        key, F.struct(*value_columns).alias("_heavy")
    )
    # Cold keys need a non-constant salt: Spark would rewrite a constant as a filter and shuffle by key alone.
    cold_keys = table.select(
        key, F.xxhash64(key).alias("_salt"), F.struct(*value_columns).alias("_light")
    )
    salt = F.when(F.isnull("_heavy"), F.xxhash64(key)).otherwise(F.xxhash64(spread))
    joined = (
        df.join(F.broadcast(hot_keys), key, "left")
        .withColumn("_salt", salt)
        .join(cold_keys, [key, "_salt"], "left")
    )
    result_columns = {
        name: F.coalesce("_heavy", "_light")[name] for name in value_columns
    }
    return joined.withColumns(result_columns).drop("_heavy", "_light", "_salt")


def _split_by_bloom_filter(
    documents: DataFrame, findings: DataFrame, words: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches with a Bloom filter (three bits in one word)."""
    word_index = F.pmod(F.xxhash64("key"), F.lit(words))
    bit_hash = F.hash("key")
    # A 64-bit shift uses only the low six bits of the shift amount.
    a, b, c = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright(bit_hash, shift)
        )
        for shift in (0, 6, 12)
    )
    mask = a.bitwiseOR(b).bitwiseOR(c)
    bloom = findings.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = documents.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop(*bloom.columns), probed.filter(
        ~might_match
    ).drop(*bloom.columns)


def join_findings(
    documents: DataFrame, findings: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    """Left-join findings, at most one row per ``key``, to their documents, shuffling as little text as possible.

    Findings are broadcast if their estimated size is small; ``extra_bytes`` is the size of a finding's arrays.
    Otherwise a Bloom filter is broadcast and only documents that pass it are shuffled, at the cost of a second scan. If
    at least half the documents have a finding, or the filter would be saturated, all documents are shuffled once.
    """
    findings = materialize(findings)
    n_findings, total_bytes = findings.agg(
        F.count("*"), F.sum(F.lit(_FINDING_BYTES) + extra_bytes)
    ).first()
    if (total_bytes or 0) <= BROADCAST_BYTES:
        return documents.join(F.broadcast(findings), "key", "left")
    build_side = findings.hint("shuffle_hash")
    if (
        n_findings > FILTER_WORDS * _MOST_KEYS_PER_WORD
        or 2 * n_findings >= documents.count()
    ):
        return documents.join(build_side, "key", "left")
    candidates, unmatched = _split_by_bloom_filter(
        documents, findings, min(n_findings // _KEYS_PER_WORD + 1, FILTER_WORDS)
    )
    return candidates.join(build_side, "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
