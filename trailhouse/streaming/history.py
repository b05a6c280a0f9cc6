"""History tables used in place of streaming state.

A job that accepts arbitrarily late data cannot use a watermark, so its state would be unbounded.
Such jobs persist their history in Parquet, and each batch reads only the day partitions it needs.
"""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, timestamp_micros, unix_date
from pyspark.sql.types import IntegerType, LongType, StructType

from trailhouse.functions.times import time_bucket
from trailhouse.operators.calendars import covering_ranges
from trailhouse.schemas import columns
from trailhouse.sources.partitioned import PartitionedTable

_DAY = timedelta(days=1)
# Days this far apart share a partition, which bounds the partition count despite bad timestamps.
_MAX_DAY_PARTITIONS = 1024


class DailyHistoryTable:
    """An append-only table partitioned by day. The ``day`` expression gives each row's date.

    Appends are idempotent per batch ID, so a restart does not create duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, day: Column):
        storage_schema = StructType(
            [*schema, *columns(batch=LongType(), day_folder=IntegerType())]
        )
        self.table = PartitionedTable(spark, path, storage_schema, ["day_folder"])
        self._names = schema.names
        self._folder = pmod(coalesce(unix_date(day), lit(0)), lit(_MAX_DAY_PARTITIONS))

    def append(self, df: DataFrame, batch_id: int) -> None:
        output_df = df.withColumns(
            {"day_folder": self._folder, "batch": lit(batch_id).cast("long")}
        )
        self.table.append_once(output_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(*self._names)

    def days_of(self, df: DataFrame, before: int) -> DataFrame:
        """Read earlier batches from the partitions that ``df`` maps to, without listing others."""
        self.table.recover()
        partitions = df.select(self._folder).distinct().collect()
        return (
            self.table.read(partitions)
            .filter(col("batch") < before)
            .select(*self._names)
        )


def build_time_range_filter(
    timestamps: DataFrame, start_col: str, end_col: str, margin: timedelta
) -> Column:
    """Build a coarse filter for stored intervals within ``margin`` of any of the ``timestamps``."""
    predicates = [
        (col(end_col) >= _to_timestamp_literal(first_day * _DAY - margin))
        & (col(start_col) <= _to_timestamp_literal((last_day + 1) * _DAY + margin))
        for first_day, last_day in covering_ranges(
            timestamps, time_bucket(timestamps.columns[0], _DAY)
        )
    ]
    return reduce(operator.or_, predicates, lit(False))


def _to_timestamp_literal(epoch_offset: timedelta) -> Column:
    return timestamp_micros(lit(epoch_offset // timedelta(microseconds=1)))
