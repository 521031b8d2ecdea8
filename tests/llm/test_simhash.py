import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from riskmart.llm import golay, queries, simhash
from riskmart.llm.components import connected_components
from riskmart.llm.hamming import link_fingerprints
from riskmart.operators.frames import create_small_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    read_source_rows,
    make_random_text,
)
from tests.support import get_data_folder


def brute_force_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def is_near_duplicate(a, b):
    return ((a ^ b) % 2**64).bit_count() <= 4


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d e", make_random_text(1, 40_000)],
    ids=lambda text: repr(text)[:20],
)
def test_fingerprints_match_brute_force(text):
    assert simhash.fingerprint((text or "").encode(), 4) == brute_force_fingerprint(
        text
    )


def test_every_word_decodes_to_one_or_six_codewords():
    codewords = golay.find_nearby_codewords(np.arange(1 << 11))
    assert Counter((codewords >= 0).sum(axis=1).tolist()) == {1: 1 + 23 + 253, 6: 1771}


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(distance)
    originals = rng.integers(-(2**63), 2**63, 100_000)
    error_masks = np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (len(originals), distance)), axis=1
    )
    original_keys, perturbed_keys = (
        golay.fuzzy_keys(fingerprints, distance)
        for fingerprints in (originals, originals ^ error_masks)
    )
    assert (
        (
            (original_keys[:, :, None] == perturbed_keys[:, None, :])
            & (original_keys[:, :, None] >= 0)
        )
        .any(axis=(1, 2))
        .all()
    )


@pytest.mark.parametrize("bucket_rows", [100_000, 60])
def test_linked_components_match_all_pairs_comparison(spark, bucket_rows):
    rng = random.Random(3)

    def flip_random_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centres = [rng.getrandbits(64) for _ in range(200)]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(1, 9), range(1, 64, 2))
        for _ in range(500)
    ]
    fingerprints = {
        value - 2**63
        for value in (
            *centres,
            *dense_cluster,
            *(flip_random_bits(c, rng.randint(3, 6)) for c in centres),
        )
    }
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    try:
        edges = link_fingerprints(
            create_small_df(spark, zip(fingerprints), "fingerprint bigint"),
            4,
            bucket_rows,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert find_connected_components(edges) == find_connected_components(
        pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)
    )


def test_connected_components_of_path_star_and_self_loop(spark, either_join):
    edges = [
        *pairwise(range(14)),
        *((100, leaf) for leaf in range(101, 400)),
        (-1, -1),
        (1, 0),
        (1, 0),
    ]
    labels = connected_components(
        create_small_df(spark, [*edges, (None, 999)], "a bigint, b bigint")
    ).collect()
    assert find_connected_components(labels) == find_connected_components(edges)
    assert len(labels) == 315 and len({row.component for row in labels}) == 3


def test_source_document_groups_match_all_pairs_comparison(spark):
    fingerprints = {
        row["doc_id"]: brute_force_fingerprint(row["text"])
        for row in read_source_rows("documents")
    }
    groups = find_connected_components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    )
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group), len(group))
        for group in groups
        for doc_id in group
    )
    assert (
        list(
            map(
                tuple,
                collect_sorted(
                    queries.simhash_groups(spark, get_data_folder("sf0.001"))
                ),
            )
        )
        == expected
    )
    assert len(groups) < len(fingerprints)


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = make_random_text(1, 3000)
    duplicate_text = make_random_text(2, 50)
    unique_text = make_random_text(3, 50)
    rows = [
        (5, long_text),
        (3, f"{long_text.upper()} end"),
        (None, long_text),
        (7, duplicate_text),
        (7, duplicate_text),
    ]
    rows += [(8, None), (9, " "), (None, unique_text)]
    deduplicated_df = simhash.drop_near_duplicates(
        create_small_df(spark, [(*row, "s") for row in rows], DOCUMENTS_SCHEMA)
    )
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], rows[3], rows[5], rows[7]]
    )
