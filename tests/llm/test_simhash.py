"""Tests for SimHash, ball hashing and connected components against brute-force references."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from kerbside.llm import queries
from kerbside.llm.ball_hashing import link_fingerprints
from kerbside.llm.components import LINK_SCHEMA, connected_components
from kerbside.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_hamming_pairs(fingerprints: np.ndarray, distance: int):
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    ).tolist()


def generate_fingerprints() -> np.ndarray:
    """Generate random walks of up to seven bit flips per step, a dense cluster and edge values."""
    rng = random.Random(5)
    fingerprints = {0, 0b1111, 2**63, 2**64 - 1, 0xF8 << 56}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(5):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
            fingerprints.add(value)
    fingerprints |= {0xABCD << 40 | rng.getrandbits(12) << 9 for _ in range(150)}
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize(
    ("distance", "cell_variants"),
    [(0, 10**6), (3, 10**6), (4, 10**6), (4, 4000), (5, 10**8)],
)
def test_links_produce_same_components_as_brute_force(spark, distance, cell_variants):
    fingerprints = generate_fingerprints()
    signed = fingerprints.view(np.int64).tolist()
    df = spark.createDataFrame(pd.DataFrame({"fingerprint": signed}))
    links = link_fingerprints(df, distance, cell_variants).collect()
    pairs = (
        (signed[i], signed[j]) for i, j in find_hamming_pairs(fingerprints, distance)
    )
    assert reference_connected_components(
        signed, links
    ) == reference_connected_components(signed, pairs)


def test_rejects_distance_above_maximum(spark):
    with pytest.raises(ValueError, match="distance"):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 7)


def test_connected_components_on_path_star_and_sparse_graphs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-5000, 5000), 2400)
    edges = list(zip(nodes[:999], nodes[1:1000])) + [
        (nodes[1000], n) for n in nodes[1001:1800]
    ]
    edges += [rng.sample(nodes[1800:], 2) for _ in range(300)]
    links = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], LINK_SCHEMA
    )
    linked_nodes = {node for edge in edges for node in edge}
    assert dict(
        connected_components(links).collect()
    ) == reference_connected_components(linked_nodes, edges)


def test_skewed_near_duplicate_groups_match_brute_force(spark, nothing_is_small):
    words = generate_text(1, 400).split()
    texts = [
        " ".join(words[:i] + ["edited"] + words[i + 1 :]) for i in range(0, 400, 8)
    ]
    texts += [generate_text(seed % 70, 30) for seed in range(100)] + [
        "one two",
        "One\ttwo",
        "",
        None,
    ]
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    expected = reference_connected_components(
        range(len(texts)), find_hamming_pairs(fingerprints, 4)
    )
    group_sizes = Counter(expected.values())
    assert len(set(fingerprints[:50])) > 20 and group_sizes.most_common(1)[0][1] > 40

    actual = (
        find_near_duplicates(documents(spark, enumerate(texts))).drop("row").collect()
    )
    assert sorted(actual) == [
        (
            doc_id,
            signed,
            expected[doc_id],
            group_sizes[expected[doc_id]],
            doc_id == expected[doc_id],
        )
        for doc_id, signed in enumerate(fingerprints.view(np.int64).tolist())
    ]


def test_deduplication_keeps_one_edge_case_row_per_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 6, 7, 8, 10, 11)]
    assert Counter(tuple(row[:4]) for row in deduped_df.collect()) == Counter(expected)


def test_near_copies_query_returns_hex_fingerprints_and_groups(spark, small_folder):
    docs = pd.read_parquet(f"{small_folder}/documents.parquet").sort_values("doc_id")
    fingerprints = [reference_simhash(text) for text in docs.text]
    ids = docs.doc_id.tolist()
    groups = reference_connected_components(
        range(len(ids)), find_hamming_pairs(np.array(fingerprints, np.uint64), 4)
    )
    assert sorted(
        row[:3] for row in queries.near_copies(spark, small_folder).collect()
    ) == [
        (ids[i], f"{value:016x}", ids[groups[i]])
        for i, value in enumerate(fingerprints)
    ]
