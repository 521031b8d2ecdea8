"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. Identical fingerprints are aggregated to one row, so exact duplicates
add no search cost. Distinct fingerprints are linked through Golay keys, and clusters are the connected components.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.components import connected_components
from riskmart.llm.frames import document_key, lookup, pack, unpack, join_findings
from riskmart.llm.hamming import link_fingerprints
from riskmart.llm.workers import prepare_workers
from riskmart.session import materialize

_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes, including repeats.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    votes = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[offset : offset + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes())


def _cluster_documents(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    bucket_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, plus ``first`` (min key) and ``size`` for clusters of 2+ rows."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        values = (
            fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.fromiter(values, np.uint64).view(np.int64))

    key = document_key(id_column, text_column)
    fingerprints = materialize(
        documents.select(
            key.alias("key"), fingerprint_udf(text_column).alias("fingerprint")
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
    )
    labels = connected_components(
        link_fingerprints(distinct, max_distance, bucket_rows)
    )

    labelled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = labelled.filter(F.isnotnull("component") | (F.col("copies") > 1))
    members = materialize(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    clusters = members.groupBy("component").agg(
        F.min("key").alias("first"),
        F.sum("copies").alias("size"),
        F.count("*").alias("members"),
    )
    assignments = lookup(
        members, materialize(clusters), "component", "members", spread="fingerprint"
    )
    return lookup(
        fingerprints,
        materialize(assignments.drop("component", "key")),
        "fingerprint",
        "copies",
        spread="key",
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` (signed 64-bit), ``component_id`` and ``component_size`` of each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, with no false negatives.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null. ``bucket_rows``
    caps the candidates that a task holds from one bucket; it affects performance, never the result.

    Null and blank texts have fingerprint 0 and are linked like any other. Other columns are ignored.
    """
    clustered = _cluster_documents(
        documents, shingle_words, max_distance, bucket_rows, id_column, text_column
    )
    return clustered.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.coalesce("first.id", "key.id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, with all its columns.

    Null ids sort last, and ties are broken by text hash. If both id and hash are equal, an arbitrary row is kept.
    """
    clustered = _cluster_documents(
        documents, shingle_words, max_distance, bucket_rows, id_column, text_column
    )
    key_counts = (
        clustered.filter(F.isnotnull("first"))
        .groupBy("key", (F.col("key") == F.col("first")).alias("wins"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("wins") | (F.col("count") > 1)).drop("count")
    )
    flagged = join_findings(
        pack(documents, key=document_key(id_column, text_column)), duplicate_keys
    )
    deduplicated = flagged.filter(F.isnull("wins"))
    if duplicate_keys.filter("wins").count():
        deduplicated = deduplicated.union(
            flagged.filter("wins").dropDuplicates(["key"])
        )
    return unpack(deduplicated)
