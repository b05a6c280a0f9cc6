"""File compaction for partitioned tables: merge small files and split oversized ones."""

import itertools
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from trailhouse.schemas import columns
from trailhouse.sources.literals import literal_dataframe
from trailhouse.sources.partitioned import Partition, PartitionedTable
from trailhouse.workspace import checkpointed

_TASK_RANGE_SCHEMA = columns(n_tasks=LongType(), first_task=LongType())


class FileSizeRange(NamedTuple):
    """The desired size range for a table's files, in bytes."""

    smallest: int = 128 * 2**20
    largest: int = 512 * 2**20

    @property
    def target(self) -> int:
        """The target size: the geometric mean, which leaves the same ratio to either bound."""
        return math.isqrt(self.smallest * self.largest)


def file_statistics(table: PartitionedTable) -> DataFrame:
    """Return ``n_files``, ``n_bytes`` and the ``largest`` file size for each partition."""
    return (
        table.file_sizes()
        .groupBy(*table.partition_by)
        .agg(
            count("*").alias("n_files"),
            F.sum("length").alias("n_bytes"),
            F.max("length").alias("largest"),
        )
    )


def compact(
    table: PartitionedTable,
    size_range: FileSizeRange = FileSizeRange(),
    where: Column | None = None,
) -> list[Partition]:
    """Rewrite all partitions that need compaction together, in place, and return them.

    A partition is compact if it has at most ``ceil(n_bytes / size_range.smallest)`` files and none
    exceeds ``size_range.largest``. Rows are unchanged, and the next run completes an interrupted
    one. ``where`` is an optional partition filter.

    Merged files compress better, so a partition can end up smaller than planned and need another
    pass. Raises ``RuntimeError`` if a pass would only repeat an earlier attempt, which means the
    size range cannot be met.
    """
    table = table.with_private()
    table.recover()
    has_too_many_files = col("n_files") > ceil(col("n_bytes") / size_range.smallest)
    needs_compaction = has_too_many_files | (col("largest") > size_range.largest)
    attempted: set[tuple[Partition, int]] = set()
    while True:
        candidates_df = file_statistics(table).filter(
            needs_compaction if where is None else needs_compaction & where
        )
        plan_df = candidates_df.select(
            *table.partition_by, ceil(col("n_bytes") / size_range.target)
        )
        file_counts = {tuple(row[:-1]): row[-1] for row in plan_df.collect()}
        if not file_counts:
            return sorted({partition for partition, _ in attempted}, key=table.folder)
        pending = dict(sorted(file_counts.items() - attempted, key=str))
        if not pending:
            raise RuntimeError(
                f"{size_range} cannot be met in {list(map(table.folder, file_counts))}"
            )
        table.rewrite(_repartition_by_file_count(table, pending), list(pending))
        attempted.update(pending.items())


def compact_and_count(table: PartitionedTable) -> DataFrame:
    """Compact a whole table, and return each partition's ``files_before`` and ``files_after``."""

    def count_files(alias: str) -> DataFrame:
        return file_statistics(table).select(
            *table.partition_by, col("n_files").alias(alias)
        )

    before_df = checkpointed(count_files("files_before"))
    compact(table)
    return before_df.join(count_files("files_after"), list(table.partition_by))


def _repartition_by_file_count(
    table: PartitionedTable, file_counts: dict[Partition, int]
) -> DataFrame:
    """Repartition each table partition into one task per target output file.

    Rows are hashed by position rather than content, so duplicate rows are distributed evenly and
    the assignment is deterministic across task retries.
    """
    task_offsets = itertools.accumulate(file_counts.values(), initial=0)
    task_ranges_df = literal_dataframe(
        table.spark,
        [
            (*partition, n, offset)
            for (partition, n), offset in zip(file_counts.items(), task_offsets)
        ],
        StructType(
            [*(table.schema[name] for name in table.partition_by), *_TASK_RANGE_SCHEMA]
        ),
    )
    task_id = col("first_task") + pmod("place", col("n_tasks"))
    return (
        table.read(list(file_counts))
        .withColumn("place", xxhash64(monotonically_increasing_id()))
        .join(task_ranges_df, list(table.partition_by))
        .repartitionById(sum(file_counts.values()), task_id.cast("int"))
    )
