"""Test SimHash fingerprints, tree search and connected components against brute-force implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from fleetwear.llm.components import EDGE_SCHEMA, connected_components
from fleetwear.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_edges,
    simhash_groups,
)
from fleetwear.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    lower_words,
    edge_case_rows,
    generate_text,
    smallest_reachable,
)
from tests.support import configured


def reference_fingerprint(text: str | None, length: int = 4) -> int:
    tokens = lower_words(text)
    starts = range(max(len(tokens) - length + 1, bool(tokens)))
    hashes = [
        xxh64_intdigest(" ".join(tokens[start : start + length]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    bits = np.array(list(fingerprints.values()), np.uint64)
    near_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return smallest_reachable(fingerprints, ids[near_pairs].tolist())


@pytest.mark.parametrize("length", [1, 4])
def test_fingerprints_are_bitwise_majority_of_shingle_hashes(length):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(random.Random(size), size) for size in range(40)
    ]
    assert compute_fingerprints(pa.array(texts), length).tolist() == [
        reference_fingerprint(text, length) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "trees", "shard_points"),
    [(4, 3, 10**6), (4, 1, 10**6), (4, 3, 400), (7, 2, 3000), (1, 5, 3000)],
)
def test_finds_all_near_duplicates_across_boundaries_and_in_skewed_shards(
    spark, max_distance, trees, shard_points
):
    rng = random.Random(max_distance)

    def flip_random_bits(fingerprint: int, n_bits: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    base_fingerprints = [rng.getrandbits(64) for _ in range(1500)]
    neighbors = [
        flip_random_bits(fingerprint, max_distance + i % 2)
        for i, fingerprint in enumerate(base_fingerprints)
    ]
    dense_cluster = [
        flip_random_bits(base_fingerprints[0], max_distance) for _ in range(900)
    ]
    fingerprints = dict(enumerate({*base_fingerprints, *neighbors, *dense_cluster}))
    signed = np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints, signed), "node long, fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, trees, shard_points
    ).collect()
    assert smallest_reachable(fingerprints, edges) == reference_components(
        fingerprints, max_distance
    )


def test_connected_components_merges_chains_and_stars_across_partitions(
    spark, as_if_large
):
    rng = random.Random(5)
    nodes = rng.sample(range(-(2**62), 2**62 - 1), 900)
    edges = [
        *zip(nodes[:300], nodes[1:301]),
        *((nodes[301], node) for node in nodes[301:600]),
    ]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(150)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = connected_components(
            create_local_dataframe(spark, rng.sample(edges, len(edges)), EDGE_SCHEMA)
        ).collect()
    assert to_multiset(actual) == to_multiset(
        pair for pair in smallest_reachable(nodes, edges).items() if pair[0] != pair[1]
    )


def test_keeps_one_row_per_group_with_duplicates_and_edge_cases(spark):
    rng = random.Random(3)
    originals = [generate_text(rng, 600) for _ in range(30)]
    texts = (
        originals
        + [f"{text} extra" for text in originals]
        + [originals[0].upper()] * 30
    )
    rows = list(enumerate(rng.sample(texts, len(texts)))) + edge_case_rows()
    docs = documents(spark, rows)
    rows_with_id = [(doc_id, text) for doc_id, text in rows if doc_id is not None]
    components = reference_components(
        {doc_id: reference_fingerprint(text) for doc_id, text in rows_with_id}
    )
    assert len(set(components.values())) < 45

    expected = [(doc_id, components[doc_id]) for doc_id, _ in rows_with_id] + [
        (None, None),
        (None, 10_000),
    ]
    assert to_multiset(
        simhash_groups(docs).select("doc_id", "component_id")
    ) == to_multiset(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        set(components.values())
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
