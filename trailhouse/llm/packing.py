"""Bin-pack tokenized documents into sequences, splitting only those too long to fit in one."""

import math
import zlib
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from trailhouse.llm import bin_packing
from trailhouse.llm.rows import add_row_numbers, stored, with_offsets
from trailhouse.llm.text import map_text_column
from trailhouse.llm.vocabularies import load_encoder, resolve_vocabulary_path
from trailhouse.session import parallelism
from trailhouse.workspace import materialized

_CHUNKS_SCHEMA = (
    "pieces array<struct<start: long, length: long, ids_crc32: long, ids: array<int>>>"
)
_PLACEMENT_SCHEMA = (
    StructType().add("sequence_id", "long").add("offset", "long").add("fill", "long")
)


@dataclass(frozen=True)
class PackingConfig:
    """``tokenizer`` is the path of a ``tokenizers`` file, or its name in ``$TOKENIZER_DIR``.

    ``end_id`` is the EOS token appended to every document. Each pool packs roughly
    ``pieces_per_pool`` chunks.
    """

    tokenizer: str = "byte_bpe_50k.json"
    end_id: int = 2
    capacity: int = 1024
    pieces_per_pool: int = 16_384

    def __post_init__(self) -> None:
        if min(self.capacity, self.pieces_per_pool) < 1:
            raise ValueError(f"impossible {self}")


def pack_documents(
    docs: DataFrame, config: PackingConfig = PackingConfig(), with_ids: bool = False
) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk (``piece``).

    Each row has the chunk's ``start``, ``length``, ``sequence_id`` and ``offset``. ``ids_crc32`` is
    a checksum of its token ids; set ``with_ids`` to include the ``ids`` too. Only documents that
    exceed the capacity are split, with any remainder first, followed by full chunks. A null or
    empty text yields only the EOS token. Duplicate rows are packed separately and produce duplicate
    chunks. The result does not depend on input partitioning.

    Partial chunks are sorted by length and assigned to pools round-robin, so every pool has the same
    length distribution as the corpus. Underfull sequences are then regrouped into new pools and
    repacked until the sequence count stops decreasing.
    """
    tokenize = partial(
        _tokenize_and_chunk, resolve_vocabulary_path(config.tokenizer), config, with_ids
    )
    tokenized = map_text_column(
        docs.select("doc_id", "text"), "text", tokenize, _CHUNKS_SCHEMA
    )
    chunks = tokenized.select("doc_id", posexplode("pieces").alias("piece", "span"))
    chunks = stored(chunks.select("doc_id", "piece", "span.*"), "pieces")

    order_by = ["length", "ids_crc32", "doc_id", "start", "row_no"]
    ranked, _ = add_row_numbers(chunks.drop("ids"), order_by)
    is_partial = col("length") < config.capacity
    full_chunk_placement = {"sequence_id": col("number"), "offset": lit(0).cast("long")}
    packed = ranked.filter(~is_partial).withColumns(full_chunk_placement)
    packed = packed.unionByName(_pack_pools(ranked.filter(is_partial), config))
    if with_ids:
        packed = packed.join(chunks.select("row_no", "ids"), "row_no")
    return packed.drop("row_no", "number")


def build_token_sequences(chunks: DataFrame) -> DataFrame:
    """Return the token ``ids`` and chunk ``lengths`` (for attention masking) per ``sequence_id``.

    ``chunks`` must come from ``pack_documents`` with ``with_ids=True``.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    return chunks.groupBy("sequence_id").agg(
        flatten(sorted_chunks.ids).alias("ids"), sorted_chunks.length.alias("lengths")
    )


def _tokenize_and_chunk(
    tokenizer_path: str, config: PackingConfig, with_ids: bool, texts: pa.Array
) -> dict[str, list]:
    encode = load_encoder(tokenizer_path)
    eos = np.array([config.end_id], "<u4")

    def chunk_text(text: str) -> list[tuple]:
        ids = np.concatenate([encode(text), eos], dtype="<u4").view("<i4")
        bounds = pairwise([0, *range(len(ids), 0, -config.capacity)[::-1]])
        chunks = ((start, ids[start:stop]) for start, stop in bounds)
        return [
            (start, len(chunk), zlib.crc32(chunk), chunk if with_ids else None)
            for start, chunk in chunks
        ]

    return {"pieces": list(map(chunk_text, texts.to_pylist()))}


def _pack_pools(chunks: DataFrame, config: PackingConfig) -> DataFrame:
    n_pools = max(math.ceil(chunks.count() / config.pieces_per_pool), 1)
    packed = _optimize_pools(
        chunks.withColumn("pool", col("number") % n_pools), n_pools, config
    )
    is_full = col("fill") == config.capacity
    completed_dfs = []
    n_previous = math.inf
    while n_pools > 1:
        packed = materialized(packed, "placed")
        fill_counts = dict(
            packed.filter("offset = 0").groupBy("fill").count().collect()
        )
        n_full = fill_counts.pop(config.capacity, 0)
        n_underfull = sum(fill_counts.values())
        n_tokens = sum(fill * n for fill, n in fill_counts.items())
        if (
            n_full + n_underfull == n_previous
            or n_tokens > (n_underfull - 1) * config.capacity
        ):
            break
        completed_dfs.append(packed.filter(is_full))
        pooled, n_pools = _reassign_pools(packed.filter(~is_full), config)
        packed = _optimize_pools(pooled, n_pools, config)
        n_previous = n_underfull
    return reduce(DataFrame.unionByName, completed_dfs, packed).drop("fill")


def _reassign_pools(
    underfull: DataFrame, config: PackingConfig
) -> tuple[DataFrame, int]:
    """Assign each sequence to a new ``pool``, and return the chunks and the pool count.

    Sequences are sorted by fill so that the emptiest share a pool. A pool's last sequence may push
    it over its size limit, and it has room for two sequences however small that limit is.
    """
    weight = least(2 * count("*"), lit(config.pieces_per_pool)).alias("share")
    sequences = underfull.groupBy("sequence_id", "fill").agg(weight)
    sequence_offsets = with_offsets(sequences, [], ["fill", "sequence_id"], "share")
    pool = floor(col("offset") / (2 * config.pieces_per_pool)).alias("pool")
    pools = materialized(sequence_offsets.select("sequence_id", pool), "pools")
    return underfull.join(pools, "sequence_id"), pools.agg(F.max("pool")).first()[0] + 1


def _optimize_pools(
    pooled: DataFrame, n_pools: int, config: PackingConfig
) -> DataFrame:
    """Bin-pack each ``pool``, setting ``sequence_id``, ``offset`` and ``fill`` for every chunk.

    The search starts from the existing sequences, or from best-fit decreasing if there are none.
    """
    base_schema = pooled.drop("pool", *_PLACEMENT_SCHEMA.names).schema

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        lengths = pool["length"].to_pylist()
        if "sequence_id" in pool.column_names:
            sequences = pool.group_by("sequence_id").aggregate([("length", "list")])
            initial_bins = sorted(
                tuple(sorted(items)) for items in sequences["length_list"].to_pylist()
            )
        else:
            initial_bins = bin_packing.best_fit_decreasing(lengths, config.capacity)
        first_indices, offsets, fills = _compute_placements(
            lengths, bin_packing.improve_packing(initial_bins, config.capacity)
        )
        placement_cols = [
            pool["number"].take(first_indices),
            pa.array(offsets),
            pa.array(fills),
        ]
        return pa.table(
            pool.select(base_schema.names).columns + placement_cols,
            base_schema.names + _PLACEMENT_SCHEMA.names,
        )

    n_partitions = min(n_pools, parallelism(pooled.sparkSession))
    pooled = pooled.withColumn("pool", col("pool").cast("int")).repartitionById(
        n_partitions, "pool"
    )
    return pooled.groupBy("pool").applyInArrow(
        pack_pool, StructType([*base_schema, *_PLACEMENT_SCHEMA])
    )


def _compute_placements(lengths: list[int], bins: list[bin_packing.Bin]) -> np.ndarray:
    """For each chunk, return its sequence's first chunk index, its offset and the sequence fill."""
    unassigned = defaultdict(list)
    for chunk_index, length in enumerate(lengths):
        unassigned[length].append(chunk_index)
    placements = [(0, 0, 0)] * len(lengths)
    for items in bins:
        first_index = unassigned[items[0]][-1]
        offset = 0
        fill = sum(items)
        for length in items:
            placements[unassigned[length].pop()] = first_index, offset, fill
            offset += length
    return np.array(placements).T
