"""SimHash near-duplicate detection using a self-join on a binary trie of fingerprints.

Two fingerprints within Hamming distance ``k`` differ in at most ``k // 2`` bits in one of their
halves. The trie is therefore built twice, once with each half as the prefix, and its top 32 levels
are traversed with half the error budget. This finds every matching pair while pruning most node
pairs near the root.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lower,
    lpad,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from trailhouse.llm import trie
from trailhouse.llm.rows import (
    document_sort_key,
    row_key,
    stored,
    join_group_rows,
    join_source_rows,
)
from trailhouse.llm.text import map_text_column
from trailhouse.operators.graph import connected_components
from trailhouse.session import parallelism
from trailhouse.sources.literals import literal_dataframe
from trailhouse.tasks import Batches, map_batches
from trailhouse.workspace import materialized

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_HALF_BITS = trie.KEY_BITS // 2
_SAMPLES_PER_SUBTRIE = 16
_FEWEST_KEYS, _MOST_KEYS = 1 << 11, 1 << 19


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its word shingle hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` words is a single shingle,
    and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(trie.KEY_BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, trie.KEY_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` per row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. A component's
    id is its smallest ``doc_id``, and exactly one row is ``kept``, even if that id is duplicated.
    Null, empty and blank texts have fingerprint 0, which is matched like any other.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        hashes = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return {"fingerprint": np.array(hashes, np.uint64).view(np.int64)}

    texts = docs.select("doc_id", row_key(), "text")
    hashed_df = stored(
        map_text_column(texts, "text", compute_fingerprints, "fingerprint long"),
        "fingerprints",
    )
    # Deduplicate by fingerprint so that exact duplicates are processed as a single row.
    groups = hashed_df.groupBy("fingerprint").agg(
        F.min(document_sort_key()).alias("first"), count("*").alias("n_rows")
    )
    groups = _with_component_representatives(
        materialized(groups, "classes"), max_distance
    )
    return join_group_rows(hashed_df, groups, ["fingerprint"], "n_rows").select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        (col("row_no") == col("keeper.row_no")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows retained by ``find_near_duplicates``, with all their original columns."""
    retained_keys = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .filter("kept")
        .select("row_key")
    )
    return join_source_rows(retained_keys, docs).select("row.*")


def find_spanning_edges(
    distinct_df: DataFrame, max_distance: int, subtrie_size: int | None = None
) -> DataFrame:
    """Return ``source, target`` edges spanning each component of near-duplicate fingerprints.

    The top of each trie is built from a small sample so that no subtrie has much more than
    ``subtrie_size`` keys, with dense key ranges split more deeply. The sample only affects how the
    work is partitioned. Tasks then finish traversing the subtrie pairs that were not pruned. Each
    pair emits a spanning forest rather than every match, so it yields fewer edges than it has keys.
    """
    spark = distinct_df.sparkSession
    keys = distinct_df.select("fingerprint")
    n_tasks = parallelism(spark)
    subtrie_size = subtrie_size or min(
        max(keys.count() // n_tasks, _FEWEST_KEYS), _MOST_KEYS
    )
    modulus = max(subtrie_size // _SAMPLES_PER_SUBTRIE, 1)
    sample = _to_uint64(
        keys.filter(xxhash64("fingerprint") % modulus == 0).toArrow().column(0)
    )
    budgets = [max_distance // 2] * _HALF_BITS + [max_distance] * _HALF_BITS

    bounds, pairs = {}, []
    for swapped in (False, True):
        root = trie.build_top_trie(
            np.sort(_swap_halves(sample, swapped)), _SAMPLES_PER_SUBTRIE
        )
        subtrie_ids = {key: i for i, key in enumerate(root.subtries())}
        bounds[swapped] = np.array(list(subtrie_ids), np.uint64)
        candidates = trie.find_candidate_subtrie_pairs(root, root, budgets)
        pairs += [
            (swapped, subtrie_ids[left], subtrie_ids[right])
            for left, right in candidates
        ]

    assignments = map_batches(
        keys, partial(_place, bounds), "swapped boolean, subtrie long, key long"
    )
    subtries = assignments.groupBy("swapped", "subtrie").agg(
        collect_list("key").alias("keys")
    )
    subtries = materialized(subtries, "subtries")
    pairs_df = literal_dataframe(
        spark, pairs, StructType.fromDDL("swapped boolean, left long, right long")
    )
    for side in ("left", "right"):
        pairs_df = pairs_df.repartition(n_tasks, "swapped", side)
        pairs_df = pairs_df.join(
            subtries.toDF("swapped", side, f"{side}_keys"), ["swapped", side]
        )
    return map_batches(
        pairs_df, partial(_join_subtries, budgets), "source long, target long"
    )


def _with_component_representatives(groups: DataFrame, max_distance: int) -> DataFrame:
    """Add ``keeper``, the representative row of each distinct fingerprint's component."""
    parents = connected_components(find_spanning_edges(groups, max_distance))
    nodes = groups.join(
        parents.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = materialized(
        nodes.withColumn("root", coalesce("parent", "fingerprint")), "roots"
    )
    components = nodes.groupBy("root").agg(
        F.min("first").alias("keeper"), count("*").alias("n_classes")
    )
    joined_df = join_group_rows(
        nodes, materialized(components, "keepers"), ["root"], "n_classes"
    )
    return materialized(joined_df.select("fingerprint", "n_rows", "keeper"), "classes")


def _place(bounds: dict[bool, np.ndarray], batches: Batches) -> Batches:
    for batch in batches:
        for swapped, lower_bounds in bounds.items():
            keys = _swap_halves(_to_uint64(batch["fingerprint"]), swapped)
            subtrie_ids = np.searchsorted(lower_bounds, keys, side="right") - 1
            columns = [np.full(len(keys), swapped), subtrie_ids, keys.view(np.int64)]
            yield pa.record_batch(columns, names=["swapped", "subtrie", "key"])


def _join_subtries(budgets: Sequence[int], batches: Batches) -> Batches:
    for batch in batches:
        for pair in batch.to_struct_array():
            keys = left = right = np.sort(_to_uint64(pair["left_keys"].values))
            if pair["left"] != pair["right"]:
                right = np.sort(_to_uint64(pair["right_keys"].values))
                keys = np.concatenate([left, right])
            right_offset = len(keys) - len(right)
            matches = trie.find_close_key_pairs(left, right, budgets)
            roots = _find_component_roots(
                len(keys), ((i, j + right_offset) for i, j in matches)
            )
            non_root = roots != np.arange(len(keys))
            fingerprints = _swap_halves(keys, pair["swapped"].as_py()).view(np.int64)
            yield pa.record_batch(
                [fingerprints[non_root], fingerprints[roots[non_root]]],
                names=["source", "target"],
            )


def _find_component_roots(
    n_nodes: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    for sources, targets in edges:
        while (unmerged := roots[sources] != roots[targets]).any():
            sources = roots[sources[unmerged]]
            targets = roots[targets[unmerged]]
            np.minimum.at(
                roots, np.maximum(sources, targets), np.minimum(sources, targets)
            )
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def _swap_halves(keys: np.ndarray, swapped: bool) -> np.ndarray:
    """Swap each key's high and low 32 bits if ``swapped``. The operation is its own inverse."""
    return keys << _HALF_BITS | keys >> _HALF_BITS if swapped else keys


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
