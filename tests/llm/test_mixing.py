"""Tests for source mixing: per-source word targets, blocks and output documents."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    row_multiset,
    split_words,
)
from tests.samples import count_values, records
from trailhouse.llm import runs
from trailhouse.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: i % 3 + 1 for i, name in enumerate(names)}, {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if scale * weights[name] > 3 * sizes[name]
        }
        targets |= capped or {name: scale * weight for name, weight in weights.items()}
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_mix_matches_targets(docs, report):
    source_sizes = Counter()
    sampled_counts = Counter()
    for row in records(docs):
        source_sizes[row["source"]] += len(split_words(row["text"]))
    targets = reference_targets(source_sizes)
    rows = records(report)
    for row in rows:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        epochs = round(row["target"]) // max(row["source_size"], 1)
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
        sampled_counts[row["source"]] += row["taken"]
    assert len(rows) == docs.count()
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.5)


@pytest.fixture(scope="module")
def small_mix(spark):
    """Build a mix of ``doc_id:position`` words. Source ``b`` is too small for its weight."""
    sources = ["a"] * 60 + ["b"] * 2 + ["c"] * 20
    rows = [
        (
            doc_id,
            " ".join(f"{doc_id}:{position}" for position in range(5 + doc_id % 40)),
            "en",
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    docs = documents(spark, *rows)
    config = MixConfig(block_words=8, blocks_per_shard=50)
    return mix_sources(docs, assign_cyclic_weights(docs, runs.WEIGHT_CYCLE), config)


def test_source_mix_run_meets_all_targets(spark, typical):
    assert_mix_matches_targets(
        runs.read_table(spark, typical, "documents"), runs.source_mix(spark, typical)
    )


def test_edge_case_mix_meets_targets_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    mix = runs.build_default_mix(docs)
    assert_mix_matches_targets(docs, mix.words_taken())
    assert set(row_multiset(mix.documents().drop("text"))) <= set(
        row_multiset(docs.drop("text"))
    )


def test_redistributes_excess_budget_of_capped_source(small_mix):
    assert_mix_matches_targets(small_mix.docs, small_mix.words_taken())
    assert count_values(
        small_mix.words_taken().filter("source = 'b'"), "taken / size"
    ) == {3: 2}


def test_blocks_are_full_contiguous_and_stratified_across_shards(small_mix):
    blocks = records(small_mix.blocks())
    assert sorted(50 * block["shard"] + block["slot"] for block in blocks) == [
        *range(len(blocks))
    ]
    assert sum(len(block["words"]) != 8 for block in blocks) <= 3 * 3
    assert max(len(block["words"]) for block in blocks) == 8
    counts = Counter(block["shard"] for block in blocks if block["source"] == "c")
    expected = 50 * counts.total() / len(blocks)
    assert all(abs(counts[shard] - expected) < 12 for shard in range(len(blocks) // 50))


def test_blocks_documents_and_word_counts_are_consistent(small_mix):
    word_counts = Counter(
        word for block in records(small_mix.blocks()) for word in block["words"]
    )
    texts = [row["text"] for row in records(small_mix.documents())]
    assert Counter(word for text in texts for word in split_words(text)) == word_counts
    sampled_counts = Counter(
        dict(small_mix.words_taken().select("doc_id", "taken").collect())
    )
    assert (
        Counter(int(word.split(":")[0]) for word in word_counts.elements())
        == sampled_counts
    )


def test_epochs_are_sequential_and_reshuffled(small_mix):
    epochs, blocks = [], defaultdict(list)
    for row in records(
        small_mix.slots.filter("stream.source = 'c'").orderBy("shard", "slot")
    ):
        epochs.append(row["epoch"])
        blocks[row["epoch"]].append(row["block"])
    assert epochs == sorted(epochs)
    assert sorted(blocks[0]) == sorted(blocks[1]) == [*range(len(blocks[0]))]
    assert sorted(blocks[0]) != blocks[0] != blocks[1]


def test_mix_depends_on_seed_but_not_partitioning(spark, small_mix):
    def get_sampled_counts(docs, seed):
        config = MixConfig(block_words=8, blocks_per_shard=50, seed=seed)
        mix = mix_sources(docs, assign_cyclic_weights(docs, runs.WEIGHT_CYCLE), config)
        return count_values(mix.words_taken(), "doc_id", "taken")

    expected = count_values(small_mix.words_taken(), "doc_id", "taken")
    assert (
        get_sampled_counts(small_mix.docs.repartition(5), 0)
        == expected
        != get_sampled_counts(small_mix.docs, 1)
    )


def test_skips_unweighted_sources_even_if_budget_is_unmet(spark, small_mix):
    weights = spark.sql(
        "VALUES ('b', 1), ('c', NULL), ('gone', 5) AS weights(source, weight)"
    )
    report = mix_sources(small_mix.docs, weights).words_taken()
    assert set(count_values(report, "source", "taken / size")) == {
        ("a", 0),
        ("b", 3),
        ("c", 0),
    }
