"""Readers for the raw zone: plain or gzipped JSON Lines in ``YYYY/MM/DD/HH`` directories."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    format_string,
    lit,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from trailhouse.functions.arrival import arrival_columns
from trailhouse.periods import Day, Hour, UsageError
from trailhouse.schemas import ARRIVAL_HOUR, LISTED_FILES, RAW_LINES
from trailhouse.sources import files
from trailhouse.sources.literals import empty_dataframe

EARLIEST_HOUR = Hour("0001", "01", "01", "00")
LATEST_HOUR = Hour("9999", "12", "31", "23")


@dataclass(frozen=True)
class RawTree:
    """Reads the hourly partitions under ``root``. Files are read as text so no line is dropped."""

    spark: SparkSession
    root: str

    def folder(self, hour: Hour) -> str:
        return f"{self.root}/{hour.folder}"

    def has_landed(self, hour: Hour) -> bool:
        return files.exists(self.spark, self.folder(hour))

    def versions(self, hours: Sequence[Hour]) -> dict[Hour, str]:
        """Return a fingerprint per landed hour that changes whenever any of its files changes."""
        file_name = substring_index("path", "/", -1)
        metadata_hash = F.hex(
            bit_xor(xxhash64(file_name, "length", "modificationTime"))
        )
        version = format_string(
            "%d files, %d bytes, %s", count("*"), F.sum("length"), metadata_hash
        )
        rows = self.file_sizes(hours).groupBy(*ARRIVAL_HOUR).agg(version).collect()
        return dict.fromkeys(hours, "0 files") | {
            Hour(*row[:-1]): row[-1] for row in rows
        }

    def hours(self, start: Hour = EARLIEST_HOUR, end: Hour = LATEST_HOUR) -> list[Hour]:
        """List landed hours from ``start`` to ``end`` inclusive, pruning all other directories."""
        prefixes: list[tuple[str, ...]] = [()]
        for depth in range(1, len(ARRIVAL_HOUR) + 1):
            prefixes = [
                (*prefix, name)
                for prefix in prefixes
                for name in files.children(self.spark, "/".join((self.root, *prefix)))
                if start[:depth] <= (*prefix, name) <= end[:depth]
            ]
        hours = []
        for prefix in prefixes:
            with suppress(UsageError):
                hours.append(Hour.from_args(prefix))
        return hours

    def hours_of(self, days: Sequence[Day]) -> list[Hour]:
        """List the landed hours for the given days."""
        return [
            hour for day in days for hour in self.hours(day.first_hour, day.last_hour)
        ]

    def lines(self, hours: Sequence[Hour]) -> DataFrame:
        """Read every line of the given landed hours, with its ``source_file`` and arrival hour."""
        if not hours:
            return empty_dataframe(self.spark, RAW_LINES)
        return _with_source_metadata(
            self.spark.read.text([self.folder(hour) for hour in hours])
        )

    def file_sizes(self, hours: Sequence[Hour]) -> DataFrame:
        """Return the arrival hour and ``length`` in bytes of each file in the given landed hours."""
        files_df = empty_dataframe(self.spark, LISTED_FILES)
        if hours:
            files_df = self.spark.read.load(
                [self.folder(hour) for hour in hours], "binaryFile"
            )
        return files_df.withColumns(arrival_columns("path"))

    def stream_lines(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Return a stream with the same columns as ``lines`` that processes each file once."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return _with_source_metadata(reader.text(self.root))


def _with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add arrival columns and ``source_file``, the object key starting at the root directory name."""
    file_uri = col("_metadata.file_path")
    escaped_key = replace(substring_index(file_uri, "/", -6), lit("+"), lit("%2B"))
    return text_df.select(
        url_decode(escaped_key).alias("source_file"),
        col("value").alias("line"),
        *(column.alias(name) for name, column in arrival_columns(file_uri).items()),
    )
