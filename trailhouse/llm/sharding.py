"""A reproducible shuffle of a table into shards balanced by row count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit
from pyspark.sql.types import StructType

from trailhouse.llm.permutation import permute_index, int_div
from trailhouse.llm.rows import (
    find_hot_row_keys,
    add_row_numbers,
    row_key,
    stored,
    join_source_rows,
)
from trailhouse.session import overridden
from trailhouse.sources.files import staging_folder
from trailhouse.workspace import get_workspace_root

# Without this setting, a query's shuffle files stay on disk until they are garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shard_and_slot(
    index: Column, n_rows: int, n_shards: int, seed: int
) -> tuple[Column, Column]:
    """Compute the shard and slot for a global row ``index``, without needing the row data."""
    position = permute_index(
        index, lit(max(n_rows, 1)).cast("long"), lit(seed).cast("long")
    )
    shard = (position % n_shards).cast("int")
    return shard.alias("shard"), int_div(position, n_shards).alias("slot")


def assign_shards(
    docs: DataFrame, n_shards: int, *extra_cols: Column, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``extra_cols``, ``row_key``, ``number``, ``shard`` and ``slot`` per row.

    Rows are numbered in id order, shuffled with a Feistel permutation and assigned to shards
    round-robin. Shard sizes therefore differ by at most one row, slots are contiguous, and the
    result depends on the rows and the seed but not on the input file layout or partitioning.

    Null ids sort last, and ties on id are broken by row content. Duplicate rows each get their
    own slot. With fewer rows than shards, the last shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    df = stored(docs.select("doc_id", *extra_cols, row_key()), "shard_rows")
    df, n_rows = add_row_numbers(df, [asc_nulls_last("doc_id"), "row_key", "row_no"])
    return df.drop("row_no").select(
        "*", *shard_and_slot(col("number"), n_rows, n_shards, seed)
    )


def write_shards(docs: DataFrame, shard_dir: str, n_shards: int, seed: int = 0) -> None:
    """Write Parquet files partitioned by ``shard``, with a ``slot`` and the full ``row`` struct.

    A large shard is written by many tasks. Reading its files in name order yields sorted slots.

    Rows are shuffled twice: to join them to their assignments, then to sort them. They are staged
    in between and the first shuffle's files are deleted, so the disk never has to hold both.
    """
    spark = docs.sparkSession
    assignments = assign_shards(docs, n_shards, seed=seed)
    df = join_source_rows(assignments, docs, find_hot_row_keys(assignments)).select(
        "shard", "slot", "row"
    )
    shuffle_cleanup = overridden(spark, _SHUFFLE_CLEANUP_CONF)
    with shuffle_cleanup, staging_folder(
        spark, get_workspace_root(spark)
    ) as staging_dir:
        df.write.parquet(staging_dir, mode="append", compression="zstd")
        sorted_df = (
            spark.read.schema(df.schema).parquet(staging_dir).orderBy("shard", "slot")
        )
        sorted_df.write.partitionBy("shard").parquet(shard_dir, compression="zstd")


def read_shards(
    spark: SparkSession, shard_dir: str, row_schema: StructType
) -> DataFrame:
    """Read ``slot``, ``row`` and ``shard`` from ``write_shards`` output, which may be empty."""
    schema = (
        StructType().add("slot", "long").add("row", row_schema).add("shard", "integer")
    )
    return spark.read.schema(schema).parquet(shard_dir)
