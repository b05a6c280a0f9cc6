"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every slot of
every output shard samples a source, takes that source's next block under a per-epoch permutation,
and is joined to the block by index. Only counts and ids are shuffled until the caller requests
the text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from trailhouse.llm.permutation import permute_index, int_div
from trailhouse.llm.rows import (
    find_hot_row_keys,
    add_row_numbers,
    row_key,
    stored,
    join_group_rows,
    with_offsets,
    join_source_rows,
)
from trailhouse.llm.text import WHITESPACE_PATTERN, WORD_PATTERN
from trailhouse.session import parallelism
from trailhouse.workspace import materialized

_TICKETS_PER_BUNDLE = 4096


@dataclass(frozen=True)
class MixConfig:
    """``budget`` is the mix size as a fraction of input words; ``max_epochs`` limits repetition."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(f"impossible {self}")


@dataclass(frozen=True)
class MixPlan:
    """The result of ``mix_sources``. Its DataFrames identify a source by ``stream.source``.

    ``slots`` has one row per ``shard`` and ``slot``, with its ``stream``, ``epoch``, ``block`` and
    ``n_words``. ``spans`` maps documents to slots: each row places ``length`` words of a document,
    beginning at word ``start``, at ``offset`` in the slot.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    slots: DataFrame
    spans: DataFrame

    def words_taken(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, and sampled word count."""
        sampled_counts = self.spans.groupBy("row_no").agg(
            F.sum("length").alias("taken")
        )
        return (
            join_group_rows(self.sizes, self.sources, ["stream"], "n_documents")
            .join(sampled_counts, "row_no", "left")
            .fillna(0, ["taken"])
            .select("doc_id", "size", "source_size", "target", "taken", "stream.source")
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch in which it is sampled.

        Fully sampled texts are unchanged. The rest are trimmed to their sampled passages.
        """
        samples = self.spans.groupBy("row_key", "row_no", "size", "epoch").agg(
            sort_array(collect_list(struct("start", "length"))).alias("passages"),
            (F.sum("length") < col("size")).alias("is_cut"),
        )
        words = regexp_extract_all(
            "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        passages = transform(
            "passages", lambda x: F.slice("words", x.start + 1, x.length)
        )
        text = when(isnull("words"), col("row.text"))
        text = text.otherwise(array_join(flatten(passages), ""))
        return (
            join_source_rows(samples, self.docs, find_hot_row_keys(self.sizes))
            .withColumn("words", when(col("is_cut"), words))
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks, with ``shard``, ``slot``, ``source`` and ``words``."""
        span_struct = struct(
            "shard", "slot", "stream.source", "offset", "start", "length"
        )
        doc_spans = self.spans.groupBy("row_key", "row_no").agg(
            collect_list(span_struct).alias("spans")
        )
        sorted_spans = sort_array(collect_list(struct("offset", "words")))

        def add_words(span: Column) -> Column:
            return span.withField(
                "words", F.slice("words", span.start + 1, span.length)
            )

        return (
            join_source_rows(doc_spans, self.docs, find_hot_row_keys(self.sizes))
            .withColumn("words", regexp_extract_all("row.text", lit(WORD_PATTERN), 0))
            .select(inline(transform("spans", add_words)))
            .groupBy("shard", "slot", "source")
            .agg(flatten(sorted_spans.words).alias("words"))
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` that samples each ``source`` in proportion to its ``weight``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by
    weight. Each source contributes exactly its target, rounded to a word: only the last block of an
    epoch may be partial. No word repeats until every word in its source has been sampled once.

    A null source is treated like any other. Sources without a positive weight and texts without
    words contribute nothing. Duplicate rows count separately. The plan is deterministic for the
    given rows and seed, regardless of input partitioning.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes = stored(
        docs.select("doc_id", row_key(), _null_safe_source_key(), size.alias("size")),
        "sizes",
    )
    sources = materialized(_with_targets(sizes, weights, config), "targets")
    slots = _with_blocks(_assign_sources_to_slots(sources, config), config)
    return MixPlan(
        docs, sizes, sources, slots, _build_document_spans(sizes, slots, config)
    )


def assign_cyclic_weights(docs: DataFrame, cycle: list[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted by name with nulls last."""
    names = materialized(docs.select("source").distinct(), "source_names")
    names, _ = add_row_numbers(names, [asc_nulls_last("source")])
    return names.select(
        "source", lit(cycle)[col("number") % len(cycle)].alias("weight")
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to use as a join key, so that null sources compare equal."""
    return struct(col("source").alias("source")).alias("stream")


def _with_targets(sizes: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    The words per unit of weight increase until the uncapped sources fill the remaining budget.
    """
    totals = sizes.groupBy("stream").agg(
        count("*").alias("n_documents"), F.sum("size").alias("source_size")
    )
    source_weights = weights.filter("weight > 0").groupBy(_null_safe_source_key())
    source_weights = source_weights.agg(F.sum("weight").cast("double").alias("weight"))
    sources = materialized(
        totals.join(source_weights, "stream", "left").fillna(0, ["weight"]), "sources"
    )
    cap = col("source_size") * config.max_epochs
    scale = 0.0
    while True:
        is_capped = scale * col("weight") >= cap
        remaining = config.budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if (next_scale[0] or 0) <= scale:
            return sources.withColumn("target", least(scale * col("weight"), cap))
        scale = next_scale[0]


def _assign_sources_to_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a source to every ``shard`` and ``slot`` by sampling without replacement.

    Each block in a source's quota gets a global index (``ticket``), which a permutation maps to a
    slot. A shard's source counts are therefore multinomial, conditioned on the per-source totals.
    """
    quotas = sources.select(
        "stream", "source_size", F.round("target").cast("long").alias("quota")
    )
    size, quota = col("source_size"), col("quota")
    n_blocks = int_div(quota, size) * _n_blocks(size, config) + _n_blocks(
        quota % size, config
    )
    quotas = quotas.filter(quota > 0).withColumn("n_tickets", n_blocks)
    n_slots = lit(quotas.agg(F.sum("n_tickets")).first()[0] or 1).cast("long")
    last_index = col("offset") + col("n_tickets") - 1
    batch_starts = sequence("offset", last_index, lit(_TICKETS_PER_BUNDLE))
    indices = sequence(
        "bundle", least(col("bundle") + _TICKETS_PER_BUNDLE - 1, last_index)
    )
    return (
        with_offsets(quotas, [], ["stream"], "n_tickets")
        .withColumn("bundle", explode(batch_starts))
        .repartition(parallelism(sources.sparkSession), "bundle")
        .withColumn("ticket", explode(indices))
        .withColumn("place", permute_index(col("ticket"), n_slots, lit(config.seed)))
        .select(
            "stream",
            "source_size",
            "quota",
            int_div(col("place"), config.blocks_per_shard).alias("shard"),
            (col("place") % config.blocks_per_shard).alias("slot"),
        )
    )


def _with_blocks(slots: DataFrame, config: MixConfig) -> DataFrame:
    """Number each source's slots across shards, and map each to an ``epoch`` and ``block``."""
    slots = materialized(slots, "slots")
    running_total = F.sum("count").over(Window.partitionBy("stream").orderBy("shard"))
    counts = slots.groupBy("stream", "shard").count()
    counts = counts.withColumn("earlier", running_total - col("count"))
    index_in_shard = (
        row_number().over(Window.partitionBy("stream", "shard").orderBy("slot")) - 1
    )

    size, sample_index, epoch, step = map(col, ("source_size", "draw", "epoch", "turn"))
    n_blocks = _n_blocks(size, config)
    n_full = int_div(size, config.block_words)
    key = xxhash64(lit(config.seed), "stream", epoch)
    # A source's trailing partial block stays last in every epoch.
    block = when(step < n_full, permute_index(step, n_full, key)).otherwise(step)
    remaining_words = (
        least(col("quota") - epoch * size, size) - step * config.block_words
    )
    n_words = least(remaining_words, lit(config.block_words))
    return (
        slots.join(counts, ["stream", "shard"])
        .withColumn("draw", col("earlier") + index_in_shard)
        .withColumns(
            {"epoch": int_div(sample_index, n_blocks), "turn": sample_index % n_blocks}
        )
        .select(
            "shard",
            "slot",
            "stream",
            "epoch",
            block.alias("block"),
            n_words.alias("n_words"),
        )
    )


def _build_document_spans(
    sizes: DataFrame, slots: DataFrame, config: MixConfig
) -> DataFrame:
    """Pack each source's documents into blocks, and join the blocks to the slots by index."""
    order_by = [xxhash64(lit(config.seed), "row_key"), "row_key", "row_no"]
    packed = with_offsets(sizes.filter("size > 0"), ["stream"], order_by, "size")
    doc_start = col("offset")
    doc_end = col("offset") + col("size")
    blocks = sequence(
        *(int_div(pos, config.block_words) for pos in (doc_start, doc_end - 1))
    )
    block_start = col("block") * config.block_words
    start = greatest(doc_start, block_start)
    length = least(doc_end, block_start + col("n_words")) - start
    return (
        packed.withColumn("block", explode(blocks))
        .join(slots, ["stream", "block"])
        .filter(length > 0)
        .withColumns(
            {
                "start": start - doc_start,
                "length": length,
                "offset": start - block_start,
            }
        )
        .drop("block", "n_words")
    )


def _n_blocks(n_words: Column, config: MixConfig) -> Column:
    return int_div(n_words + config.block_words - 1, config.block_words)
