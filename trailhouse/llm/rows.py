"""Skew-tolerant helpers for keying, numbering and joining the rows of a corpus."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    substring,
    to_json,
    unhex,
)
from pyspark.sql.types import StructType

from trailhouse.operators.skew import HotKeys
from trailhouse.session import parallelism
from trailhouse.sources.literals import literal_dataframe
from trailhouse.workspace import materialized

_MICROSECOND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": f"{_MICROSECOND_FORMAT}XXX",
    "timestampNTZFormat": _MICROSECOND_FORMAT,
}


def row_key() -> Column:
    """Return a 128-bit hash of all columns. Unlike an id, it is shared only by identical rows."""
    digest = sha2(to_json(struct("*"), _TIMESTAMP_FORMAT_OPTIONS), 256)
    # Make the key non-nullable so that joins don't recompute it just for a null check.
    return coalesce(unhex(substring(digest, 1, 32)), lit(b"")).alias("row_key")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the workspace with a ``row_no`` that is unique even for duplicates."""
    return materialized(df.withColumn("row_no", monotonically_increasing_id()), label)


def document_sort_key(*leading_cols: Column) -> Column:
    """Return a unique sort key for stored documents: ``leading_cols``, then id with nulls last."""
    return struct(
        *leading_cols, isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "row_no"
    )


def find_hot_row_keys(df: DataFrame) -> HotKeys:
    """Find the ``row_key`` values with too many duplicate rows for a single task."""
    return HotKeys.find(df, ["row_key"])


def join_source_rows(
    df: DataFrame, source_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join ``df`` to ``source_df`` on ``row_key``, adding the source row as a ``row`` struct.

    ``source_df`` is shuffled once, after map-side deduplication. Rows of ``df`` that match
    ``hot_keys`` are salted, and their source row is replicated to each of their tasks.
    """
    keyed = source_df.select(row_key(), struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    if not hot_keys:
        return df.join(keyed, "row_key")
    salted = hot_keys.join(df.filter(hot_keys.is_hot), keyed.filter(hot_keys.is_hot))
    return df.filter(~hot_keys.is_hot).join(keyed, "row_key").unionByName(salted)


def join_group_rows(
    members: DataFrame, groups: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Join each member to its group's single row, where ``size_col`` holds the member count.

    A group is hot if it would fill more than a quarter of a task, so there are at most four hot
    groups per task. These are broadcast to avoid shuffling their members. Both DataFrames are read
    more than once, so they should be materialized.
    """
    is_hot = col(size_col) > members.count() / (4 * parallelism(members.sparkSession))
    hot_groups = groups.filter(is_hot)
    non_hot_members = members.join(
        broadcast(hot_groups.select(*keys)), list(keys), "left_anti"
    )
    return members.join(broadcast(hot_groups), list(keys)).unionByName(
        non_hot_members.join(groups.filter(~is_hot), list(keys))
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based row ``number``, along with the row count.

    ``order_by`` must have no ties. Only one count per partition is collected to the driver.
    ``df`` is read twice, so it should be materialized.
    """
    partitioned = _range_partition_and_sort(df, order_by)
    stats = sorted(
        partitioned.groupBy("_range").agg(count("*"), F.min("_place")).collect()
    )
    offsets = list(accumulate((size for _, size, _ in stats), initial=0))
    shifts = [
        (partition_id, offset - min_id)
        for (partition_id, _, min_id), offset in zip(stats, offsets)
    ]
    shifts_df = literal_dataframe(
        df.sparkSession, shifts, StructType.fromDDL("_range int, _shift long")
    )
    row_number = (col("_place") + col("_shift")).alias("number")
    return (
        partitioned.join(broadcast(shifts_df), "_range").select(
            *df.columns, row_number
        ),
        offsets[-1],
    )


def with_offsets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], size_col: str
) -> DataFrame:
    """Add ``offset``, the cumulative sum of ``size_col`` over preceding rows with the same ``keys``.

    ``order_by`` must have no ties. Large groups are summed across multiple tasks, and only the
    per-partition totals are combined.
    """
    partitioned = _range_partition_and_sort(df, [*keys, *order_by])
    partition_cols = [*keys, "_range"]

    def sum_preceding(partition_by: Sequence[str], order_col: str) -> Column:
        return F.sum(size_col).over(
            Window.partitionBy(*partition_by).orderBy(order_col)
        ) - col(size_col)

    totals = partitioned.groupBy(*partition_cols).agg(F.sum(size_col).alias(size_col))
    partition_offsets = totals.select(
        *partition_cols, sum_preceding(keys, "_range").alias("_start")
    )
    offset = (col("_start") + sum_preceding(partition_cols, "_place")).alias("offset")
    return partitioned.join(partition_offsets, partition_cols).select(
        *df.columns, offset
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``df`` into evenly sized, ascending partitions.

    Adds the partition id (``_range``) and a row id that is consecutive within it (``_place``).
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialized(sorted_df.withColumns(position_cols), "ranges")
