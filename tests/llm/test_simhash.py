"""Tests for SimHash and the trie self-join, checked against brute-force pairwise comparison."""

import random
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql.types import StructType

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    row_multiset,
    split_words,
)
from tests.samples import count_values, records
from trailhouse.llm import runs, trie
from trailhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from trailhouse.sources.literals import literal_dataframe

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = split_words((text or "").translate(_LOWER))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def brute_force_pairs(keys, max_distance):
    return {
        (a, b)
        for a in keys
        for b in keys
        if a < b and (a ^ b).bit_count() <= max_distance
    }


def generate_clustered_keys(seed, n_clusters, cluster_size):
    """Generate key clusters by random walks of 1-3 bit flips, creating chains and near misses."""
    rng = random.Random(seed)
    keys = {0, 1, 1 << 63, 2**64 - 1}
    for _ in range(n_clusters):
        cluster = [rng.getrandbits(64)]
        while len(cluster) < cluster_size:
            flipped_bits = rng.sample(range(64), rng.randint(1, 3))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        keys.update(cluster)
    return sorted(keys)


def assert_matches_brute_force(docs, result):
    rows = [
        (row["doc_id"], reference_fingerprint(row["text"])) for row in records(docs)
    ]
    keys = {key for _, key in rows}
    component_by_key = components(keys, brute_force_pairs(keys, 2))

    def get_component_id(key):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in component_by_key[key] and doc_id is not None
            ),
            default=None,
        )

    expected = [(doc_id, f"{key:016x}", get_component_id(key)) for doc_id, key in rows]
    actual = count_values(result, "doc_id", "fingerprint", "component_id")
    assert sorted(actual.elements(), key=repr) == sorted(expected, key=repr)
    assert result.filter("kept").count() == len(set(component_by_key.values()))


def test_simhash_run_matches_brute_force(spark, typical):
    docs = runs.read_table(spark, typical, "documents")
    assert_matches_brute_force(docs, runs.simhash_near_dedup(spark, typical))


def test_edge_case_rows_match_brute_force(spark):
    docs = make_edge_case_documents(spark)
    assert_matches_brute_force(docs, find_near_duplicates(docs))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_trie_search_finds_each_close_pair_once(distance, monkeypatch):
    monkeypatch.setattr(trie, "_PAIRS_AT_ONCE", 500)
    keys = generate_clustered_keys(distance, 10, 40)
    key_array = np.array(keys, np.uint64)
    batches = trie.find_close_key_pairs(key_array, key_array, [distance] * 64)
    pairs = [(keys[a], keys[b]) for left, right in batches for a, b in zip(left, right)]
    assert sorted(pairs) == sorted(brute_force_pairs(keys, distance))


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_spanning_edges_preserve_components_across_subtries(spark, distance):
    keys = sorted(
        {*generate_clustered_keys(1, 60, 10), *generate_clustered_keys(2, 1, 400)}
    )
    signed_rows = [(key,) for key in np.array(keys, np.uint64).view(np.int64).tolist()]
    fingerprints = literal_dataframe(
        spark, signed_rows, StructType.fromDDL("fingerprint long")
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(fingerprints, distance, 48).collect()
    ]
    assert components(keys, edges) == components(
        keys, brute_force_pairs(keys, distance)
    )


def test_top_trie_splits_dense_cluster_of_near_duplicates():
    cluster = np.arange(3000, dtype=np.uint64) + np.uint64(0xABCD << 48)
    bounds = np.array(trie.build_top_trie(cluster[::10], 16).subtries(), np.uint64)
    assert np.bincount(np.searchsorted(bounds, cluster, side="right")).max() <= 170


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    text = generate_text(1, 5000)
    rows = (
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text.upper()),
        (9, generate_text(2)),
    )
    docs = documents(spark, *rows)
    deduped = drop_near_duplicates(docs)
    assert count_values(deduped, "doc_id") == {3: 1, 9: 1}
    assert row_multiset(deduped) <= row_multiset(docs)
