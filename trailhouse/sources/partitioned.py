"""Hive-style partitioned tables (``name=value``) supporting appends and partition overwrites."""

import dataclasses
import json
import re
import secrets
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from trailhouse.schemas import ARRIVAL_DAY, LISTED_FILES
from trailhouse.sources import files
from trailhouse.sources.literals import empty_dataframe
from trailhouse.sources.parquet import (
    parallel_partition_writes,
    target_large_files,
    rebalance,
    whole_file_scans,
)

# Values for all partition columns, or for a prefix of them.
Partition = tuple[str | int | date | None, ...]
# Maps each directory of fully written staged files to its destination in the table.
Moves = Mapping[str, str]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_VALUE_PATTERN = re.compile(r"[\w+-]+")
_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST"},
}


@dataclasses.dataclass(frozen=True)
class PartitionedTable:
    """A single-writer partitioned table. The explicit schema keeps ``month=04`` as a string.

    Files may also contain ``private`` columns, which are read and written only via ``with_private``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ARRIVAL_DAY
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    private: Sequence[StructField] = ()

    def with_private(self) -> "PartitionedTable":
        schema = StructType([*self.private, *self.schema])
        return dataclasses.replace(self, schema=schema, private=())

    def folder(self, partition: Partition) -> str:
        """Return a partition's path, rejecting values that could resolve to another directory."""
        values = [
            _NULL_PARTITION_VALUE if value is None else str(value)
            for value in partition
        ]
        if not values or not all(
            _PARTITION_VALUE_PATTERN.fullmatch(value) for value in values
        ):
            raise ValueError(f"not a partition of {self.path}: {partition}")
        segments = (f"{name}={value}" for name, value in zip(self.partition_by, values))
        return "/".join((self.path, *segments))

    def partitions(self) -> list[Partition]:
        """List the partitions that have a directory, in sorted order."""
        return list(
            files.list_partition_folders(self.spark, self.path, self.partition_by)
        )

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        paths = [self.path] if partitions is None else map(self.folder, partitions)
        return self.read_paths(
            [path for path in paths if files.exists(self.spark, path)]
        )

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files or directories of the table."""
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.options(
            basePath=self.path, **_FORMAT_OPTIONS[self.file_format]
        )
        return reader.load(list(paths), self.file_format, self.schema).select(
            *self.schema.names
        )

    def file_sizes(self) -> DataFrame:
        """Return each data file's partition and ``length`` in bytes, without opening any files."""
        schema = StructType(
            [*LISTED_FILES, *(self.schema[name] for name in self.partition_by)]
        )
        if not files.children(self.spark, self.path):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.format("binaryFile").schema(schema).load(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, keeping the existing ones."""
        self.recover()
        self._write(self.sized(df), "append")

    def append_and_read(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and read back only the new files."""
        with self.staged(df) as moves:
            return self.read_paths(self._publish(moves))

    def append_once(self, df: DataFrame, idempotency_key: str | int) -> None:
        """Append ``df`` once per idempotency key, completing an interrupted append if needed."""
        marker_path = f"{self.path}/_appended/{idempotency_key}"
        if files.exists(self.spark, marker_path):
            self.recover()
            self._publish(json.loads(files.read_text(self.spark, marker_path)))
            return
        with self.staged(df) as moves:
            files.write_text(self.spark, marker_path, json.dumps(moves))
            self._publish(moves)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[Moves]:
        """Write ``df`` to a hidden staging directory and yield the moves needed to publish it."""
        self.recover()
        with files.staging_folder(self.spark, f"{self.path}/_appends") as staging_dir:
            staging = dataclasses.replace(self, path=staging_dir)
            staging._write(self.sized(df), "append")
            yield {staging.folder(p): self.folder(p) for p in staging.partitions()}

    def replace(self, df: DataFrame, covering: Sequence[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions untouched.

        Partitions in ``covering`` are always overwritten, and are emptied if absent from ``df``.
        """
        self.recover()
        self._overwrite(self.sized(df), covering)

    def rewrite(
        self,
        df: DataFrame,
        covering: Sequence[Partition],
        staged_moves: Moves | None = None,
    ) -> None:
        """Overwrite partitions with data read from them, writing one file per task and partition.

        Spark's overwrite is not atomic and there is no other source to rebuild from, so the new
        files are staged first. This lets ``recover`` complete an interrupted rewrite; call it
        before reading ``df``. ``staged_moves`` comes from another table's ``staged`` context:
        those rows are published if and only if this rewrite commits.
        """
        sorted_df = df.select(*self.schema.names)
        sorted_df = sorted_df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        with files.staging_folder(self.spark, f"{self.path}/_rewrites") as staging_dir:
            staging = dataclasses.replace(self, path=staging_dir)
            staging._write(sorted_df, "append")
            for partition in covering:
                files.make_folder(self.spark, staging.folder(partition))
            staged_files = {
                p: files.children(self.spark, staging.folder(p))
                for p in staging.partitions()
            }
            manifest = {
                "files": list(staged_files.items()),
                "moves": staged_moves or {},
            }
            files.write_text(self.spark, f"{staging_dir}/_READY", json.dumps(manifest))
            self._restore(staging_dir)

    def recover(self) -> None:
        """Complete any interrupted rewrite. All writes except ``rewrite`` call this first."""
        for name in files.children(self.spark, f"{self.path}/_rewrites"):
            self.with_private()._restore(f"{self.path}/_rewrites/{name}")

    def sized(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that each partition is written as a few large, sorted files."""
        return rebalance(df.select(*self.schema.names), self.partition_by, self.sort_by)

    def missed_by(
        self, overwrite: Callable[[], None], covering: Sequence[Partition]
    ) -> list[Partition]:
        """Run a dynamic overwrite and return partitions in ``covering`` that kept their old files."""
        old_files = {
            partition: f"{self.folder(partition)}/{name}"
            for partition in covering
            for name in files.children(self.spark, self.folder(partition))[:1]
        }
        overwrite()
        return [
            partition
            for partition, path in old_files.items()
            if files.exists(self.spark, path)
        ]

    def _restore(self, staging_dir: str) -> None:
        """Overwrite each partition with its first staged file via Spark, then move in the rest.

        The marker file is renamed after each step, so no step is repeated once the next has begun.
        """
        staging = dataclasses.replace(self, path=staging_dir)
        ready_marker = f"{staging_dir}/_READY"
        replaced_marker = f"{staging_dir}/_REPLACED"
        if files.exists(self.spark, ready_marker):
            staged_files = json.loads(files.read_text(self.spark, ready_marker))[
                "files"
            ]
            first_files = [
                f"{staging.folder(partition)}/{names[0]}"
                for partition, names in staged_files
                if names
            ]
            with whole_file_scans(self.spark):
                df = staging.read_paths(first_files)
                df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
                self._overwrite(df, [tuple(partition) for partition, _ in staged_files])
            files.move(self.spark, ready_marker, replaced_marker)
        if files.exists(self.spark, replaced_marker):
            manifest = json.loads(files.read_text(self.spark, replaced_marker))
            for partition, names in manifest["files"]:
                if len(names) > 1:
                    source_and_target = staging.folder(partition), self.folder(
                        partition
                    )
                    files.merge_folder(
                        self.spark, *source_and_target, leaving=names[:1]
                    )
            self._publish(manifest["moves"])
            files.move(self.spark, replaced_marker, f"{staging_dir}/_RESTORED")

    def _publish(self, moves: Moves) -> list[str]:
        return [
            path
            for move in moves.items()
            for path in files.merge_folder(self.spark, *move)
        ]

    def _overwrite(self, df: DataFrame, covering: Sequence[Partition]) -> None:
        for partition in self.missed_by(lambda: self._write(df, "overwrite"), covering):
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partition_by)
            writer = empty_df.write.options(**_FORMAT_OPTIONS[self.file_format])
            writer.save(self.folder(partition), self.file_format, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.options(**_FORMAT_OPTIONS[self.file_format])
        writer.option("partitionOverwriteMode", "dynamic")
        # Randomize the attempt ID: reusing one would also commit a killed write's finished tasks.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        with target_large_files(df.sparkSession), parallel_partition_writes(
            df.sparkSession
        ):
            writer.save(self.path, self.file_format, mode, list(self.partition_by))
