"""Managed catalog tables: zstd-compressed Parquet copies laid out for fast queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trailhouse.session import overridden
from trailhouse.sources.catalog import (
    drop_partitions,
    quote_identifier,
    list_partitions,
)
from trailhouse.sources.parquet import (
    target_large_files,
    rebalance,
    rebalance_by_bucket,
)
from trailhouse.sources.partitioned import Partition, PartitionedTable


class BucketSpec(NamedTuple):
    """The bucketing column, number of buckets and sort order within each file."""

    key: str
    buckets: int
    sort_by: Sequence[str]


@dataclass(frozen=True)
class ManagedTable:
    """A table created on first use. ``columns`` is a DDL string with partition columns last."""

    spark: SparkSession
    name: str
    columns: str
    partition_by: Sequence[str] = ()
    clustering: BucketSpec | None = None

    def create(self) -> None:
        """Create the table if it does not exist."""
        layout_clauses = (
            [f"PARTITIONED BY ({', '.join(self.partition_by)})"]
            if self.partition_by
            else []
        )
        if self.clustering:
            bucket_key, num_buckets, sort_by = self.clustering
            layout_clauses.append(
                f"CLUSTERED BY ({bucket_key}) SORTED BY ({', '.join(sort_by)}) INTO {num_buckets} BUCKETS"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_identifier(self.name)} ({self.columns})"
            f" USING parquet OPTIONS (compression 'zstd') {' '.join(layout_clauses)}"
        )

    def read(self) -> DataFrame:
        return self.spark.table(quote_identifier(self.name))

    def read_by_file(self) -> DataFrame:
        """Read the files directly, ignoring bucketing, so a skewed bucket can span many tasks."""
        return self._folders.read()

    def partitions(self) -> list[Partition]:
        self.create()
        return list_partitions(self.spark, self.name)

    def replace(self, df: DataFrame, covering: Sequence[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        Partitions in ``covering`` that receive no rows are dropped.
        """
        df = df.select(*self._folders.schema.names)
        self.drop(self._folders.missed_by(lambda: self._insert(df), covering))

    def drop(self, partitions: Sequence[Partition]) -> None:
        drop_partitions(self.spark, self.name, self.partition_by, partitions)

    def _insert(self, df: DataFrame) -> None:
        if self.clustering:
            num_buckets = int(self._details["Num Buckets"])
            df = rebalance_by_bucket(
                df, self.clustering.key, num_buckets, self.partition_by
            )
        else:
            df = rebalance(df, self.partition_by)
        dynamic_overwrite = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        with target_large_files(self.spark), overridden(self.spark, dynamic_overwrite):
            df.write.insertInto(quote_identifier(self.name), overwrite=True)

    @cached_property
    def _folders(self) -> PartitionedTable:
        location = self._details["Location"]
        return PartitionedTable(
            self.spark, location, self.read().schema, self.partition_by
        )

    @cached_property
    def _details(self) -> dict[str, str]:
        """The table's catalog metadata. An existing layout overrides the declared one."""
        self.create()
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {quote_identifier(self.name)}"
        ).collect()
        return {row.col_name: row.data_type for row in details}
