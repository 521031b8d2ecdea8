"""Finding and removing the text of benchmarks in training documents.

The benchmark's word windows are broadcast as a hash table. Every window of every document probes it as the document
is read, and a hit counts only once the words themselves are found equal. Only hits are shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, and A to Z equal their lower case; so punctuation,
spacing and capitals do not hide a copy.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.expressions import (
    any_of,
    expand_struct,
    find_all,
    index_range,
    let,
    none_of,
    null_to_empty,
    make_struct,
    total,
)
from riskmart.llm.frames import document_key, pack, unpack, join_findings
from riskmart.operators.frames import union_by_name
from riskmart.session import materialize

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_WORD_PATTERN = f"{none_of(_SEPARATORS)}+"
_ENTRY_BYTES = 64


def _normalize_phrase(words: Column, start: Column, length: Column) -> Column:
    joined = F.concat_ws(" ", F.slice(words, start + 1, length))
    return F.translate(joined, string.ascii_uppercase, string.ascii_lowercase)


def _window_hash(hashes: Column, start: Column, length: Column) -> Column:
    return F.xxhash64(F.slice(hashes, start + 1, length))


def _tokenize_and_hash(key: Column, text: Column) -> Column:
    """``key``, ``words`` and their ``hashes``, which ignore all case: that is cheaper, and hits are verified anyway."""

    def hashed(words: Column) -> Column:
        return make_struct(
            key=key,
            words=words,
            hashes=F.transform(words, lambda word: F.hash(F.lower(word))),
        )

    return expand_struct(let(find_all(null_to_empty(text), _WORD_PATTERN), hashed))


def build_benchmark_windows(
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Each distinct run of ``window`` words in the benchmark: its ``hash``, ``length``, ``phrase`` and ``items``.

    A shorter item is one window, and one without words has none. An item without an id is searched but not named.
    """
    words, start = F.col("words"), F.col("start")
    length = F.least(F.size(words), F.lit(window))
    items = benchmark.select(
        _tokenize_and_hash(F.col(id_column), F.col(text_column))
    ).filter(F.size(words) > 0)
    windows = items.select(
        "*", F.explode(index_range(F.size(words) - length + 1)).alias("start")
    )
    return windows.groupBy(
        _window_hash(F.col("hashes"), start, length).alias("hash"),
        length.alias("length"),
        _normalize_phrase(words, start, length).alias("phrase"),
    ).agg(F.collect_set("key").alias("items"))


def _find_window_matches(
    packed: DataFrame, windows: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Per document with a hit: the ``covered`` word positions and the ``items`` hit."""
    words = F.col("words")
    start = F.col("start")
    length = F.col("length")
    probes = (
        packed.select(_tokenize_and_hash(F.col("key"), F.col("text")))
        .select("*", F.explode(F.lit(list(lengths)).cast("array<int>")).alias("length"))
        .select("*", F.explode(index_range(F.size(words) - length + 1)).alias("start"))
        .withColumn("hash", _window_hash(F.col("hashes"), start, length))
    )
    # Written as an equality, the check would become a join key, and its phrase be built for every window.
    verified = F.array_contains(
        F.array("phrase"), _normalize_phrase(words, start, length)
    )
    hits = probes.join(F.broadcast(windows.drop("length")), "hash").filter(verified)
    return _merged(
        hits.select(
            "key", F.sequence(start, start + length - 1).alias("covered"), "items"
        )
    )


def _merged(hits: DataFrame) -> DataFrame:
    union = {
        name: F.sort_array(F.array_distinct(F.flatten(F.collect_set(name))))
        for name in ("covered", "items")
    }
    return hits.groupBy("key").agg(
        *(value.alias(name) for name, value in union.items())
    )


def _positions_to_spans(positions: Column) -> Column:
    """Sorted positions as ranges of ``start`` and ``end``, end exclusive."""
    firsts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    lasts = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        firsts, lasts, lambda first, last: make_struct(start=first, end=last + 1)
    )


def _annotate_contamination(
    documents: DataFrame,
    windows: DataFrame,
    block_bytes: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """The packed documents with ``n_words``, and with ``spans`` and ``items`` where they have a hit."""
    packed = pack(
        documents, key=document_key(id_column, text_column), text=F.col(text_column)
    )
    item_bytes = F.octet_length(F.col("items").cast("string")) + 8 * F.size("items")
    windows = materialize(windows)
    size, lengths = windows.agg(
        F.sum(_ENTRY_BYTES + F.octet_length("phrase") + item_bytes),
        F.sort_array(F.collect_set("length")),
    ).first()

    blocks = (size or 0) // block_bytes + 1
    scans = [
        _find_window_matches(
            packed, windows.filter(F.pmod("hash", F.lit(blocks)) == block), lengths
        )
        for block in range(blocks)
    ]
    # One scan ends before the next begins, so executors hold one block at a time.
    hits = scans[0] if blocks == 1 else _merged(union_by_name(map(materialize, scans)))
    findings = hits.select(
        "key", _positions_to_spans(F.col("covered")).alias("spans"), "items"
    )
    counted = packed.withColumn(
        "n_words",
        F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN)).cast("long"),
    )
    return join_findings(counted, findings, 32 * F.size("spans") + item_bytes)


def find_contamination(
    documents: DataFrame,
    windows: DataFrame,
    block_bytes: int = 256 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``items`` to every document.

    A word is hit if it lies in any occurrence of one of the :func:`benchmark_windows`. ``hit_spans`` are the ranges
    of hit words, counted from 0 with the end exclusive, and ``items`` the sorted ids of the items that occur. Windows
    measured to exceed ``block_bytes`` are broadcast in blocks of that size, with one scan of the documents for each.

    A null text has no words. Repeated rows and rows with null or equal ids are each judged by their own whole text.
    """
    spans = F.coalesce("spans", F.array())
    return unpack(
        _annotate_contamination(
            documents, windows, block_bytes, id_column, text_column
        ),
        "n_words",
        n_hit=total(F.transform(spans, lambda span: span["end"] - span["start"])),
        hit_spans=spans,
        items=F.coalesce("items", F.array()),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """A text without the stretches from the first to the last word of each span."""

    def keep(pieces: Column) -> Column:
        # Words and gaps alternate, so word i is piece 2i, or one later if the text starts with a gap.
        shift = F.when(pieces[0].rlike(_WORD_PATTERN), 0).otherwise(1)
        firsts = F.array_prepend(
            F.transform(spans, lambda span: 2 * span["end"] - 1 + shift), 0
        )
        ends = F.array_append(
            F.transform(spans, lambda span: 2 * span["start"] + shift), F.size(pieces)
        )
        kept = F.zip_with(
            firsts, ends, lambda first, end: F.slice(pieces, first + 1, end - first)
        )
        return F.concat_ws("", F.flatten(kept))

    return let(find_all(text, f"{_WORD_PATTERN}|{any_of(_SEPARATORS)}+"), keep)


def decontaminate(
    documents: DataFrame,
    windows: DataFrame,
    remove: str = "documents",
    block_bytes: int = 256 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove what :func:`find_contamination` finds: whole ``"documents"``, or only the hit ``"spans"`` of their texts.

    The columns stay as they are, and so does every row without a hit, also one with a null text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    marked = _annotate_contamination(
        documents, windows, block_bytes, id_column, text_column
    )
    text, spans = F.col("text"), F.col("spans")
    if remove == "documents":
        return unpack(marked.filter(spans.isNull()))
    return unpack(
        marked,
        **{
            text_column: F.when(spans.isNull(), text).otherwise(
                _remove_spans(text, spans)
            )
        },
    )
