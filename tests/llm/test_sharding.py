import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from riskmart.llm import queries, sharding
from riskmart.operators.frames import create_small_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    read_source_rows,
    documents,
    get_executed_plan,
)
from tests.support import get_data_folder


def collect_shards(sharded_df):
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shards = [
        list(shard_rows) for _, shard_rows in groupby(rows, lambda row: row.shard)
    ]
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards
    )
    return shards


def assert_balanced(shards, n_shards, tolerance_bytes):
    end_offsets = list(
        accumulate(sum(row.size for row in shard_rows) for shard_rows in shards)
    )
    assert len(end_offsets) == n_shards
    assert all(
        abs(end - end_offsets[-1] * i / n_shards) <= tolerance_bytes
        for i, end in enumerate(end_offsets, 1)
    )


@pytest.mark.parametrize("task_bytes", [1 << 20, 9000])
def test_shard_boundaries_meet_tolerance_when_one_text_is_half_the_corpus(
    spark, monkeypatch, task_bytes
):
    monkeypatch.setattr(sharding, "PROBES", 16)
    rng = random.Random(1)
    texts = ["copy" * 12 if i % 2 else str(i) * rng.randint(1, 20) for i in range(4000)]
    sharded_df = sharding.assign_shards(
        documents(spark, texts), 7, tolerance=0.002, task_bytes=task_bytes
    )
    shards = collect_shards(sharded_df)
    assert sorted(
        (row.doc_id, row.text) for shard_rows in shards for row in shard_rows
    ) == list(enumerate(texts))
    assert_balanced(shards, 7, 0.002 * sum(len(text) + 8 for text in texts) / 7)
    assert get_executed_plan(sharded_df.select("*")).count("Exchange") == 1


@pytest.mark.parametrize("repeated", [(7, "copy" * 5, "a"), (None, None, None)])
def test_duplicate_rows_are_distributed_across_shards(spark, repeated):
    rows = [(i, f"{i:020}", "b") for i in range(300)] + [repeated] * 900
    shards = collect_shards(
        sharding.assign_shards(
            create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3), 6
        )
    )
    assert Counter(row[:3] for shard_rows in shards for row in shard_rows) == Counter(
        rows
    )
    assert_balanced(shards, 6, 14)


def test_order_is_deterministic_with_equal_sort_keys_and_null_ids(spark):
    corpus_df = create_small_df(
        spark, [(None, f"{i:04}", "a") for i in range(200)], DOCUMENTS_SCHEMA
    )
    sort_keys = [F.col("source")]
    first, second = (
        collect_shards(sharding.assign_shards(df, 4, sort_keys))
        for df in (corpus_df, corpus_df.repartition(5))
    )
    assert first == second
    assert_balanced(first, 4, 0)


def test_custom_order_sorts_nulls_first_and_breaks_ties_by_id(spark):
    ids = [-(2**63), -1, 0, 1, 16, 2**63 - 1]
    rows = [
        (doc_id, "x", source)
        for source in (None, "", "a", "a\x00", "ab", "é")
        for doc_id in (None, *ids)
    ]
    corpus_df = create_small_df(
        spark, random.Random(2).sample(rows, len(rows)), DOCUMENTS_SCHEMA
    )
    shards = collect_shards(
        sharding.assign_shards(corpus_df, 14, order=[F.col("source")])
    )
    assert [row[:3] for shard_rows in shards for row in shard_rows] == rows
    assert_balanced(shards, 14, 0)
    with pytest.raises(TypeError):
        sharding.assign_shards(corpus_df, 2, order=[F.lit(0.5)])


def test_assigns_shards_to_edge_case_duplicate_and_very_long_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000]
    corpus_df = documents(spark, texts)
    assigned_rows = [
        row
        for shard_rows in collect_shards(
            sharding.assign_shards(corpus_df.union(corpus_df), 24)
        )
        for row in shard_rows
    ]
    assert sorted(row.size for row in assigned_rows) == sorted(
        2 * [len((text or "").encode()) + 8 for text in texts]
    )
    assert all(0 <= row.shard < 24 for row in assigned_rows)


def test_written_layout_is_independent_of_partitioning_and_task_size(spark, tmp_path):
    corpus_df = documents(spark, map(str, range(300)))
    sharded_df = sharding.assign_shards(corpus_df.repartition(5), 3, task_bytes=200)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        *corpus_df.columns, "size", "shard", "slot"
    )
    assert collect_sorted(written_df) == collect_sorted(
        sharding.assign_shards(corpus_df, 3)
    )


def test_manifest_matches_source_documents(spark):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_source_rows("documents", "sf0.01")
    }
    shards = collect_shards(queries.balanced_shards(spark, get_data_folder("sf0.01")))
    manifest = {
        row.doc_id: (row.size, row.text_crc32)
        for shard_rows in shards
        for row in shard_rows
    }
    assert manifest == {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert_balanced(shards, 24, max(map(len, texts.values())) / 2 + 4)
