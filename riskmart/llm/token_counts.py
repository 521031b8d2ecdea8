"""Attribute a document's tokens to its sections or fields.

Encoding sections separately gives wrong counts, because BPE merges cross section boundaries. Instead, the document is
encoded once, each token is mapped to its character span, and the spans are merge-joined with the sections within the
task. Tokens are never exploded into rows, and there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.bpe import Vocabulary, encode_batch, transducer_of
from riskmart.llm.expressions import let, null_to_empty, make_struct, prefix_sums
from riskmart.llm.frames import pack, unpack
from riskmart.llm.workers import prepare_workers

# Each rule maps the fraction of a token's characters before a boundary to the fraction of the token counted there.
CROSSING_RULES: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "first": np.ceil,
    "last": np.floor,
    "majority": lambda fraction: fraction >= 0.5,
    "proportional": lambda fraction: fraction,
}


def _build_sections(
    parts: Column, separator: str, name_fn: Callable[[Column], Column]
) -> Column:
    """Build the sections for texts joined by a separator; each section includes its trailing separator."""

    def to_sections(texts: Column) -> Column:
        ends = prefix_sums(
            F.transform(texts, lambda text: F.length(text) + len(separator))
        )
        return let(
            ends,
            lambda offsets: F.transform(
                offsets, lambda end, i: make_section(offsets, end, i)
            ),
        )

    def make_section(ends: Column, end: Column, i: Column) -> Column:
        start = F.coalesce(F.get(ends, i - 1), F.lit(0))
        return make_struct(
            name=name_fn(i),
            start=start,
            end=F.when(i + 1 < F.size(ends), end).otherwise(end - len(separator)),
        )

    return let(parts, to_sections)


def line_sections(text: Column | str) -> Column:
    """Build one section per line, including its newline: ``lead``, then ``body``. Empty text has an empty lead."""
    return _build_sections(
        F.split(null_to_empty(text), "\n"),
        "\n",
        lambda i: F.when(i == 0, "lead").otherwise("body"),
    )


def join_fields(
    df: DataFrame, columns: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate the columns into ``text`` and add ``sections``, one per column. Nulls are treated as empty."""
    packed = pack(df, parts=F.array(*(null_to_empty(name) for name in columns)))
    sections = _build_sections(
        F.col("parts"), separator, lambda i: F.lit(list(columns))[i]
    )
    return unpack(packed, text=F.array_join("parts", separator), sections=sections)


class _SectionTokenCounter:
    """Counts tokens per section for a batch of documents, using character offsets into their concatenated text."""

    def __init__(self, vocabulary: Vocabulary, rule: str):
        self._begun = np.array(
            [sum(byte & 0xC0 != 0x80 for byte in token) for token in vocabulary.tokens]
        )
        self._mid_character = np.array(
            [b"\x80" <= token < b"\xc0" for token in vocabulary.tokens]
        )
        self._counted_before = CROSSING_RULES[rule]

    def __call__(self, encoded: pa.ListArray, sections: pa.ListArray) -> pa.StructArray:
        ids = encoded.values.to_numpy()
        offsets = np.append(0, np.cumsum(self._begun[ids]))
        # Append a sentinel token that ends after every boundary.
        starts = offsets - np.append(self._mid_character[ids], False)
        ends = np.append(offsets[1:], offsets[-1] + 1)
        doc_offsets = offsets[encoded.offsets.to_numpy()]
        n_sections = sections.value_lengths().to_numpy()
        doc_starts = np.repeat(doc_offsets[:-1], n_sections)
        doc_lengths = np.repeat(np.diff(doc_offsets), n_sections)
        section_starts, section_ends = (
            bound.to_numpy() for bound in sections.flatten().flatten()
        )
        section_starts = np.clip(section_starts, 0, doc_lengths)

        bounds = doc_starts + np.array(
            [section_starts, np.clip(section_ends, section_starts, doc_lengths)]
        )
        token_idx = np.searchsorted(ends, bounds, side="right")
        fraction = (bounds - starts[token_idx]) / (ends[token_idx] - starts[token_idx])
        n_before = token_idx + self._counted_before(fraction).astype(float)
        crossing = np.where(
            token_idx[0] == token_idx[1],
            (fraction > 0).any(axis=0),
            (fraction > 0).sum(axis=0),
        )
        counts = pa.StructArray.from_arrays(
            [
                n_before[1] - n_before[0],
                (crossing * (bounds[1] > bounds[0])).astype(np.int32),
            ],
            ["tokens", "crossing"],
        )
        per_section = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_sections)), counts
        )
        return pa.StructArray.from_arrays(
            [encoded.value_lengths().cast(pa.int64()), per_section], ["total", "counts"]
        )


def attribute_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sections: Column,
    rule: str = "majority",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` for the whole text, and ``sections`` with per-section ``tokens`` and ``crossing`` counts.

    Input sections are structs of ``name``, ``start`` and ``end`` in code points, end exclusive. They may have gaps or
    overlap. ``rule`` assigns a token that crosses a boundary to the side of its ``"first"`` or ``"last"`` character, to
    the side with the ``"majority"`` of its characters (the earlier side on a tie), or to both in ``"proportional"``
    parts. Under every rule, the counts of sections that exactly partition a text sum to ``n_tokens``.

    Null texts and null section arrays are treated as empty. A null start or end defaults to that of the text. Sections
    are clipped to the text, and one that ends before it starts has no tokens. Rows are counted independently.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(
            f"the rule must be one of {', '.join(CROSSING_RULES)}, not {rule!r}"
        )
    prepare_workers(documents.sparkSession)

    @F.arrow_udf(
        "struct<total: bigint, counts: array<struct<tokens: double, crossing: int>>>"
    )
    def count_tokens_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        transducer = transducer_of(vocabulary)
        counter = _SectionTokenCounter(vocabulary, rule)
        for texts, bounds in batches:
            for ids in encode_batch(transducer, texts):
                yield counter(ids, bounds[: len(ids)])
                bounds = bounds[len(ids) :]

    def get_bounds(section: Column) -> Column:
        return make_struct(
            start=F.coalesce(section["start"], F.lit(0)),
            end=F.coalesce(section["end"], F.lit(2**31 - 1)),
        )

    def add_counts(section: Column, counts: Column) -> Column:
        fields = {name: section[name] for name in ("name", "start", "end")}
        return make_struct(
            **fields, tokens=counts["tokens"], crossing=counts["crossing"]
        )

    packed = pack(
        documents,
        text=null_to_empty(text_column),
        sections=F.coalesce(sections, F.array()),
    )
    counted = packed.withColumn(
        "found", count_tokens_udf("text", F.transform("sections", get_bounds))
    )
    return unpack(
        counted,
        n_tokens=F.col("found.total"),
        sections=F.zip_with("sections", "found.counts", add_counts),
    )
