"""Storage usage of the raw files and the tables derived from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from trailhouse.functions.aggregates import sum_where
from trailhouse.schemas import ARRIVAL_DAY
from trailhouse.sources.partitioned import PartitionedTable
from trailhouse.sources.raw_tree import RawTree


def compute_daily_storage_usage(
    raw_tree: RawTree, tables: Mapping[str, PartitionedTable]
) -> DataFrame:
    """Count files and bytes per arrival day and ``dataset``, using only file listings.

    Raw files are reported as the ``raw`` dataset. ``share_of_raw`` is a table's size, and thus its
    full-scan cost, relative to the same day's raw files.
    """
    sizes_df = raw_tree.file_sizes(raw_tree.hours()).withColumn("dataset", lit("raw"))
    for name, table in tables.items():
        table_sizes_df = table.file_sizes().withColumn("dataset", lit(name))
        sizes_df = sizes_df.unionByName(table_sizes_df, allowMissingColumns=True)
    day_window = Window.partitionBy(*ARRIVAL_DAY)
    raw_bytes = sum_where("n_bytes", col("dataset") == "raw").over(day_window)
    return (
        sizes_df.groupBy(*ARRIVAL_DAY, "dataset")
        .agg(count("*").alias("n_files"), F.sum("length").alias("n_bytes"))
        .withColumn("share_of_raw", try_divide("n_bytes", raw_bytes))
    )
