"""Helpers for controlling Parquet file sizes and write parallelism."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from trailhouse.session import overridden
from trailhouse.sources import files
from trailhouse.workspace import get_workspace_root

# Fact rows in Parquet take about 0.6 times their shuffle size, giving files of about 190 MB.
_SHUFFLE_BYTES_PER_FILE = "320m"


def target_large_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure AQE so that rebalanced writes produce about one large file per task."""
    settings = {
        # Stateful streaming disables AQE, and rebalance hints are ignored without it.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_BYTES_PER_FILE,
    }
    return overridden(spark, settings)


def parallel_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit AQE coalescing so that small partitions are written across all cores."""
    return overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )


def write_concurrently(
    spark: SparkSession, writes: Sequence[Callable[[], object]]
) -> list:
    """Run rebalanced writes to different directories concurrently and return their results."""
    # Apply the settings around all threads so a finishing write cannot reset them for the others.
    with target_large_files(spark), parallel_partition_writes(
        spark
    ), ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]


def whole_file_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure scans to read one whole file per task."""
    conf_keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    return overridden(spark, dict.fromkeys(conf_keys, "64g"))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame that is too large to cache in the workspace, for reuse across writes."""
    spark = df.sparkSession
    with files.staging_folder(spark, get_workspace_root(spark)) as staging_dir:
        df.write.parquet(staging_dir, mode="append")
        yield spark.read.schema(df.schema).parquet(staging_dir)


def rebalance(
    df: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> DataFrame:
    """Shuffle rows by output partition, keeping small partitions whole and splitting large ones."""
    rebalanced = df.hint("rebalance", *partition_by)
    return (
        rebalanced.sortWithinPartitions(*partition_by, *sort_by)
        if sort_by
        else rebalanced
    )


def rebalance_by_bucket(
    df: DataFrame, bucket_key: str, num_buckets: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance rows by output partition and bucket, splitting skewed buckets across tasks."""
    with_bucket = df.withColumn("_bucket", pmod(F.hash(bucket_key), lit(num_buckets)))
    return rebalance(with_bucket, [*partition_by, "_bucket"]).drop("_bucket")
