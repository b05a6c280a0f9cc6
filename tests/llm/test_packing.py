"""Tests for sequence packing, checked against the reference tokenizer and brute-force swaps."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.samples import count_values, records
from trailhouse.llm import runs
from trailhouse.llm.bin_packing import (
    best_fit_decreasing,
    bin_count_lower_bound,
    improve_packing,
)
from trailhouse.llm.packing import PackingConfig, pack_documents, build_token_sequences
from trailhouse.llm.vocabularies import load_encoder, resolve_vocabulary_path


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(PackingConfig.tokenizer))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_chunks(ids, capacity):
    first_length = len(ids) % capacity or capacity
    full_chunks = [
        (start, ids[start : start + capacity])
        for start in range(first_length, len(ids), capacity)
    ]
    return [(0, ids[:first_length]), *full_chunks]


def assert_valid_packing(docs, pieces, encode, capacity):
    expected = Counter(
        (
            row["doc_id"],
            piece,
            start,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for row in records(docs)
        for piece, (start, ids) in enumerate(
            reference_chunks([*encode(row["text"]), 2], capacity)
        )
    )
    assert (
        count_values(pieces, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequence_lengths = defaultdict(int)
    placements = pieces.select("sequence_id", "offset", "length").collect()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_packing_run_packs_all_tokens_with_high_utilization(spark, typical, ids_of):
    docs = runs.read_table(spark, typical, "documents")
    sequence_lengths = assert_valid_packing(
        docs, runs.best_fit_packing(spark, typical), ids_of, 1024
    )
    assert sum(sequence_lengths) / (1024 * len(sequence_lengths)) > 0.99


def test_edge_case_tokens_round_trip_across_multiple_pools(spark, ids_of):
    docs = make_edge_case_documents(spark)
    pieces = pack_documents(
        docs, PackingConfig(capacity=256, pieces_per_pool=5), with_ids=True
    )
    assert_valid_packing(docs, pieces, ids_of, 256)
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(build_token_sequences(pieces))
    }
    longest_doc_pieces = records(pieces.filter("doc_id = 11").orderBy("piece"))
    chunks = [
        sequences[row["sequence_id"]][row["offset"] :][: row["length"]]
        for row in longest_doc_pieces
    ]
    assert sum(chunks, []) == [*ids_of(docs.filter("doc_id = 11").first().text), 2]


def test_splits_only_documents_exceeding_capacity(spark):
    docs = documents(spark, *((n, " a" * (n - 1)) for n in (7, 8, 9, 16)))
    actual = count_values(
        pack_documents(docs, PackingConfig(capacity=8)), "doc_id", "start", "length"
    )
    assert set(actual) == {
        (7, 0, 7),
        (8, 0, 8),
        (9, 0, 1),
        (9, 1, 8),
        (16, 0, 8),
        (16, 8, 8),
    }


@pytest.mark.parametrize("lengths, pieces_per_pool", [([16] * 40, 5), ([16] * 4, 1)])
def test_merges_underfilled_sequences_across_pools(
    spark, ids_of, lengths, pieces_per_pool
):
    docs = documents(spark, *enumerate(" a" * (length - 1) for length in lengths))
    pieces = pack_documents(
        docs, PackingConfig(capacity=64, pieces_per_pool=pieces_per_pool)
    )
    assert assert_valid_packing(docs, pieces, ids_of, 64) == [64] * (sum(lengths) // 64)


def test_packing_is_independent_of_partitioning(spark):
    docs = documents(spark, *((n, generate_text(n, n % 50)) for n in range(300)))
    config = PackingConfig(capacity=64, pieces_per_pool=100)
    results = [
        pack_documents(df, config).collect() for df in (docs, docs.repartition(5))
    ]
    assert sorted(results[0]) == sorted(results[1])


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.sampled_from(["'s", " ", "\n", " ", "<|endoftext|>"])))
def test_fast_encoder_matches_reference_tokenizer(ids_of, parts):
    encode = load_encoder(resolve_vocabulary_path(PackingConfig.tokenizer))
    assert encode("".join(parts)).tolist() == ids_of("".join(parts))


def test_encoder_handles_long_whitespace_and_other_tokenizers(ids_of):
    text = " " * 1_100_000 + "x"
    assert load_encoder(resolve_vocabulary_path(PackingConfig.tokenizer))(
        text
    ).tolist() == ids_of(text)
    word_bpe_path = resolve_vocabulary_path("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(word_bpe_path)
        .encode("Two Words", add_special_tokens=False)
        .ids
    )
    assert load_encoder(word_bpe_path)("Two Words").tolist() == expected


def test_swaps_eliminate_extra_bin_left_by_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(initial_bins) == 3
    assert improve_packing(initial_bins, 10) == [(3, 3, 4), (3, 3, 4)]


def test_local_search_beats_best_fit_on_hard_to_pack_lengths():
    initial_bins = best_fit_decreasing(
        random.Random(0).choices(range(250, 500), k=2000), 1024
    )
    assert len(improve_packing(initial_bins, 1024)) < 0.97 * len(initial_bins)


def test_local_search_reaches_optimum_using_small_items_from_full_bins():
    lengths = random.Random(0).choices(range(20, 400), k=8000)
    initial_bins = best_fit_decreasing(lengths, 1024)
    assert (
        len(initial_bins)
        > len(improve_packing(initial_bins, 1024))
        == math.ceil(sum(lengths) / 1024)
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(1, 40), max_size=30))
def test_local_search_preserves_items_and_reaches_local_optimum(lengths):
    bins = improve_packing([(length,) for length in lengths], 40)
    assert sorted(sum(bins, ())) == sorted(lengths)
    assert all(0 < sum(items) <= 40 for items in bins)
    assert len(bins) >= bin_count_lower_bound(lengths, 40)
    if len(bins) > bin_count_lower_bound(lengths, 40):
        for target_bin, source_bin in permutations(
            [items for items in bins if sum(items) < 40], 2
        ):
            for n_removed, n_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
                removed_totals = {
                    sum(subset) for subset in combinations(target_bin, n_removed)
                }
                added_totals = {
                    sum(subset) for subset in combinations(source_bin, n_added)
                }
                deltas = {
                    added - removed
                    for added in added_totals
                    for removed in removed_totals
                }
                threshold = max(sum(source_bin) - sum(target_bin), 0)
                assert not any(
                    threshold < delta <= 40 - sum(target_bin) for delta in deltas
                )
