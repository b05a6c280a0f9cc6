"""Run Python over Arrow batches on executors, for logic that Spark's built-ins cannot express."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailhouse.sources import files
from trailhouse.workspace import generate_workspace_path

Batches = Iterator[pa.RecordBatch]

# Keep batches small: data derived from a batch of text can be tens of times larger than the input.
BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on batches of a few megabytes, with this library available to tasks."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    _distribute_library(spark.sparkContext)
    return df.mapInArrow(func, schema)


def resolve_arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a directory URI from ``files.qualify_path``."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@cache
def _distribute_library(sc: SparkContext) -> None:
    """Ship this library to the executors as a zip file, so it need not be installed on them."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{generate_workspace_path(spark, 'library')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
