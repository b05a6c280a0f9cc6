"""Parquet tables with atomic, idempotent batch writes, for sinks that must tolerate retries.

Each batch has its own directory and becomes visible only once its commit marker exists. Readers
never see a partial batch, and writing a committed batch ID again leaves the table unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from trailhouse.operators.membership import possibly_among
from trailhouse.sources import files
from trailhouse.sources.literals import empty_dataframe
from trailhouse.sources.parquet import target_large_files, rebalance


@dataclass(frozen=True)
class BatchTable:
    """An append-only table. Filters on the ``sort_by`` columns skip most of each file."""

    spark: SparkSession
    path: str
    schema: StructType
    sort_by: Sequence[str] = ()

    def batches(self) -> list[int]:
        """Return the sorted IDs of committed batches, using a single directory listing."""
        return sorted(map(int, files.children(self.spark, self._marks)))

    def has(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self._marks}/{batch_id}")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        df = df.select(*self.schema.names)
        if self.has(batch_id):
            # A stateful stream commits its state only when the batch is evaluated.
            df.write.format("noop").mode("append").save()
            return
        with target_large_files(df.sparkSession):
            writer = rebalance(df, sort_by=self.sort_by).write
            writer.option("partitionOverwriteMode", "static")
            writer.parquet(self._folder(batch_id), mode="overwrite")
        files.write_text(self.spark, f"{self._marks}/{batch_id}")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including a ``batch`` column."""
        schema = StructType(list(self.schema)).add("batch", "long")
        if not batch_ids:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    @property
    def _marks(self) -> str:
        return f"{self.path}/_complete"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Each batch stores only changed rows.

    Batch IDs are consecutive from 0, and batches are compacted in tiers. With a ``merge_every`` of
    24, batch 48 compacts batches 25-48, and batch 576 compacts batches 1-576. A row is therefore
    rewritten, and a read scans a few more directories, only each time the history grows 24-fold.
    Batch 0, which holds the backlog, is never rewritten. Directories superseded by compaction can
    safely expire. ``merge_every`` must not change for the lifetime of a table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    sort_by: Sequence[str] = ()
    merge_every: int = 24

    @cached_property
    def _log(self) -> BatchTable:
        schema = StructType(list(self.schema)).add("removed", "boolean")
        return BatchTable(self.spark, self.path, schema, self.sort_by)

    def next_batch(self) -> int:
        return max(self._log.batches(), default=-1) + 1

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key. A row with ``removed`` set to true is a tombstone for its key."""
        if "removed" not in df.columns:
            df = df.withColumn("removed", lit(False))
        ids_to_compact = [
            i
            for i in self._live_batches(batch_id)
            if i > batch_id - self._span(batch_id)
        ]
        if ids_to_compact:
            changes = df.select(*self._log.schema.names, lit(batch_id).alias("batch"))
            df = self._newest(
                self._log.read_batches(ids_to_compact).unionByName(changes)
            )
        self._log.append(df, batch_id)

    def read(
        self,
        before: int | None = None,
        versions_where: Column | None = None,
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot immediately preceding batch ``before``.

        ``versions_where`` prunes the scan. If it matches a version of a key, it must match all
        later versions too. ``keys_of`` contains some or all of the key columns and is a best-effort
        filter: rows with no match in it may be dropped before the shuffle.
        """
        batch_ids = self._live_batches(self.next_batch() if before is None else before)
        versions = self._log.read_batches(batch_ids)
        if versions_where is not None:
            versions = versions.filter(versions_where)
        if keys_of is not None and batch_ids:
            versions = possibly_among(versions, keys_of, keys_of.columns)
        latest_versions = self._newest(versions) if len(batch_ids) > 1 else versions
        return latest_versions.filter("NOT removed").select(*self.schema.names)

    def _span(self, batch_id: int) -> int:
        """Return the number of batches compacted into this batch's directory, including itself."""
        span = 1
        while batch_id and batch_id % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _live_batches(self, before: int) -> list[int]:
        live_ids, batch_id = [], before - 1
        while batch_id >= 0:
            live_ids.append(batch_id)
            batch_id -= self._span(batch_id)
        return live_ids

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch"))
        )
        return versions.withColumn("age", version_rank).filter("age = 1")
