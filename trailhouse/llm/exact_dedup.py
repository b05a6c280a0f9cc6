"""Exact deduplication using a tree merge of sorted runs of digests."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    shiftright,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from trailhouse.llm.rows import (
    document_sort_key,
    row_key,
    stored,
    join_group_rows,
    join_source_rows,
)
from trailhouse.llm.text import WHITESPACE_PATTERN
from trailhouse.session import parallelism
from trailhouse.workspace import materialized

# Runs are sorted by SHA-256. An independent hash and the byte length guard against collisions.
_DEDUP_KEY = ("digest", "check", "n_bytes")


def find_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Group documents with identical text and mark the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for
    each input row.

    Whitespace is ignored, so null, empty and blank texts form one group. Each group keeps the row
    with the longest original text, breaking ties by smallest id. Exactly one row per group is
    ``kept``, even if that row is itself duplicated.
    """
    stripped_text = regexp_replace("text", f"{WHITESPACE_PATTERN}+", "")
    texts = docs.select("doc_id", row_key(), coalesce("text", lit("")).alias("text"))
    digests = texts.withColumn("bare", stripped_text).select(
        "doc_id",
        "row_key",
        length("text").alias("n_chars"),
        unhex(sha2("bare", 256)).alias("digest"),
        xxhash64("bare").alias("check"),
        octet_length("bare").alias("n_bytes"),
        spark_partition_id().alias("partition"),
    )
    members = stored(digests, "digests")
    groups = materialized(merge_sorted_runs(members, fan_in), "distinct_digests")
    return join_group_rows(members, groups, _DEDUP_KEY, "group_size").select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("keeper.row_no")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their original columns."""
    kept_keys = find_exact_duplicates(docs, fan_in).filter("kept").select("row_key")
    return join_source_rows(kept_keys, docs).select("row.*")


def merge_sorted_runs(members: DataFrame, fan_in: int) -> DataFrame:
    """Merge into one sorted run of distinct digests, each with its ``keeper`` and ``group_size``.

    Each partition starts with its own run. At each level of a binomial tree of radix ``fan_in``,
    runs whose ids differ only in the last digit are shuffled and merged, keeping only the best
    entry per digest. This limits skew: a text reaches a merge at most ``fan_in`` times, however
    many duplicates it has. As the number of runs shrinks, each is split into more digest ranges,
    so the root of the tree has the same parallelism as the leaves.
    """
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    n_runs = n_tasks = parallelism(members.sparkSession)
    leaves = members.select(
        (col("partition") % n_runs).alias("run"),
        *_DEDUP_KEY,
        document_sort_key((-col("n_chars")).alias("brevity")).alias("keeper"),
        lit(1).alias("group_size"),
    )
    runs = _reduce_by_digest(leaves, "run")
    digest_prefix = conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long")
    while n_runs > 1:
        n_runs = math.ceil(n_runs / fan_in)
        n_ranges = math.ceil(n_tasks / n_runs)
        partition_id = col("run") * n_ranges + shiftright(digest_prefix * n_ranges, 32)
        shuffled = (
            runs.withColumn("run", expr(f"run DIV {fan_in}"))
            .withColumn("task", partition_id.cast("int"))
            .repartitionById(n_runs * n_ranges, "task")
        )
        runs = _reduce_by_digest(shuffled, "task", "run")
    return runs.select(*_DEDUP_KEY, "keeper", "group_size")


def _reduce_by_digest(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate to one entry per digest within each group.

    Spark uses sort-based aggregation for the minimum of a struct, so the result is a sorted run.
    """
    return entries.groupBy(*group_cols, *_DEDUP_KEY).agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )
