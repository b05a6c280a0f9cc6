"""Restore archived lines to their original hourly landing directories."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, concat, floor, lit

from trailhouse.functions.arrival import arrival_columns
from trailhouse.periods import Hour
from trailhouse.schemas import ARRIVAL_HOUR
from trailhouse.sources import files
from trailhouse.sources.parquet import rebalance, write_concurrently
from trailhouse.sources.raw_tree import RawTree

# Gzip is not splittable, so files should not be much larger than a normal input split.
LINES_PER_FILE = 250_000

_BYTE_ORDER_MARK = "\ufeff"
_BOM_LINES_PER_FILE = 10_000


def land_lines(
    lines: DataFrame, tree: RawTree, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Append ``object_key, line_no, line`` rows to ``tree``, gzipped if the key ends in ``.gz``.

    Output is split by size, not by object: an hour's small objects share a file, and a large one
    spans several. Files become visible only once they are complete, and every line round-trips
    unchanged. Use ``ObjectStore.put`` to restore one file per object instead.
    """
    spark = lines.sparkSession
    with_arrival = lines.withColumns(arrival_columns("object_key"))
    has_bom = col("line").startswith(_BYTE_ORDER_MARK)
    is_gzip = col("object_key").endswith(".gz")
    outputs = {
        "plain": (
            _rebalance_by_hour(with_arrival.filter(~has_bom & ~is_gzip)),
            "none",
            lines_per_file,
        ),
        "packed": (
            _rebalance_by_hour(with_arrival.filter(~has_bom & is_gzip)),
            "gzip",
            lines_per_file,
        ),
        "marked": (_to_bom_prefixed_files(with_arrival.filter(has_bom)), "none", 1),
    }
    with files.staging_folder(spark, f"{tree.root}/_landing") as staging_dir:
        write_concurrently(
            spark,
            [
                partial(_write, f"{staging_dir}/{name}", *outputs[name])
                for name in outputs
            ],
        )
        for name in outputs:
            partition_dirs = files.list_partition_folders(
                spark, f"{staging_dir}/{name}", ARRIVAL_HOUR
            )
            for hour, folder in partition_dirs.items():
                files.merge_folder(spark, folder, tree.folder(Hour.from_args(hour)))


def _write(folder: str, rows: DataFrame, codec: str, rows_per_file: int) -> None:
    writer = rows.select("line", *ARRIVAL_HOUR).write.partitionBy(*ARRIVAL_HOUR)
    writer.option("maxRecordsPerFile", rows_per_file).text(folder, codec)


def _rebalance_by_hour(lines: DataFrame) -> DataFrame:
    return rebalance(lines, ARRIVAL_HOUR, sort_by=["object_key", "line_no"])


def _to_bom_prefixed_files(lines: DataFrame) -> DataFrame:
    """Build one row per output file, prepending an extra BOM because readers strip the first."""
    chunk_index = floor(col("line_no") / _BOM_LINES_PER_FILE)
    content = concat(lit(_BYTE_ORDER_MARK), array_join(collect_list("line"), "\n"))
    return lines.groupBy(*ARRIVAL_HOUR, "object_key", chunk_index).agg(
        content.alias("line")
    )
