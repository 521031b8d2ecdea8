"""Byte-level BPE encoding and decoding of whole documents. Token ids match tiktoken's for the same ranks.

Both operations process Arrow batches without a shuffle. Each Python worker holds one size-bounded transducer. Its
state is only a cache, so a task retried on another worker produces the same ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.expressions import null_to_empty
from riskmart.llm.frames import pack, unpack
from riskmart.llm.transducer import StreamDecoder, Transducer
from riskmart.llm.workers import prepare_workers

# Pre-tokenization regex for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ENCODE_CHUNK_SIZE = 1 << 19
_DECODE_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank (empty for unused ranks) and the pre-tokenization regex."""

    tokens: tuple[bytes, ...] = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a file of base64 tokens and their ranks. Only the driver needs the file, not the executors."""
        fields = Path(path).read_bytes().split()
        tokens = dict(
            zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]), strict=True)
        )
        return cls(
            tuple(tokens.get(rank, b"") for rank in range(max(tokens, default=0) + 1)),
            pattern,
        )


@lru_cache(maxsize=1)
def transducer_of(vocabulary: Vocabulary) -> Transducer:
    """Return this process's cached transducer for a vocabulary, reusing transitions built by earlier tasks."""
    return Transducer(vocabulary.tokens, vocabulary.pattern)


def encode_batch(transducer: Transducer, texts: pa.Array) -> Iterator[pa.ListArray]:
    """Yield the token ids for a batch of texts, in chunks of rows to limit memory usage."""
    chunk, n_chars = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py().decode(errors="replace"))
        n_chars += len(chunk[-1])
        if n_chars >= _ENCODE_CHUNK_SIZE:
            yield transducer.encode(chunk)
            chunk, n_chars = [], 0
    if chunk:
        yield transducer.encode(chunk)
    # Otherwise the Arrow memory pool retains its peak allocation for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def _decode_rows(decoder: StreamDecoder, rows: pa.ListArray) -> pa.Array:
    ids = rows.values.fill_null(-1).to_numpy()

    def decode_row(start: int, end: int) -> bytes:
        parts = [
            decoder.feed(ids[i : min(i + _DECODE_CHUNK_SIZE, end)])
            for i in range(start, end, _DECODE_CHUNK_SIZE)
        ]
        return "".join([*parts, decoder.finish()]).encode()

    return pa.array(
        (decode_row(*bounds) for bounds in pairwise(rows.offsets.to_pylist())),
        pa.string(),
        size=len(rows),
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Encode the full text of each document into a ``token_ids`` column.

    Null or empty text produces an empty array. Special-token strings are encoded as ordinary text, and invalid UTF-8
    is replaced with U+FFFD. Each row is encoded independently, without truncation or deduplication.
    """
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = transducer_of(vocabulary)
        return (ids for texts in batches for ids in encode_batch(transducer, texts))

    return documents.withColumn("token_ids", encode_udf(null_to_empty(text_column)))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a ``decoded`` text column.

    A null array decodes to an empty string. Null or unknown ids and invalid UTF-8 sequences become U+FFFD.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(vocabulary.tokens)
        return (_decode_rows(decoder, ids) for ids in batches)

    return df.withColumn("decoded", decode_udf(F.coalesce(ids_column, F.array())))


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Run the equivalent of :func:`encode` followed by :func:`decode` in a single Python UDF pass."""
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = transducer_of(vocabulary)
        decoder = StreamDecoder(vocabulary.tokens)
        for texts in batches:
            for ids in encode_batch(transducer, texts):
                yield pa.StructArray.from_arrays(
                    [ids, _decode_rows(decoder, ids)], ["token_ids", "decoded"]
                )

    packed_df = pack(documents, both=round_trip_udf(null_to_empty(text_column)))
    return unpack(
        packed_df, token_ids=F.col("both.token_ids"), decoded=F.col("both.decoded")
    )
