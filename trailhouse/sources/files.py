"""Directory listing and small control file I/O on Spark's configured Hadoop file system."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cache, partial

from pyspark import SparkContext
from pyspark.sql import SparkSession

from trailhouse.workspace import generate_unique_name


@cache
def _get_java_class(sc: SparkContext, class_name: str):
    return getattr(sc._jvm, class_name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark.sparkContext, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and host that Spark resolves for it."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, directory: str) -> list[str]:
    """List entry names, skipping hidden ones as Spark does. Return [] for a missing directory."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    if not file_system.isDirectory(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J call per entry.
    java_class = partial(_get_java_class, spark.sparkContext)
    paths = java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in listing.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def list_partition_folders(
    spark: SparkSession, root: str, partition_by: Sequence[str]
) -> dict[tuple[str, ...], str]:
    """Map partition values to their leaf ``column=value`` directories under ``root``."""
    partition_dirs = {(): root}
    for column in partition_by:
        partition_dirs = {
            (*values, name.removeprefix(f"{column}=")): f"{directory}/{name}"
            for values, directory in partition_dirs.items()
            for name in children(spark, directory)
            if name.startswith(f"{column}=")
        }
    return partition_dirs


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, directory: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, directory)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {directory}")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.{generate_unique_name('unfinished')}"
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def merge_folder(
    spark: SparkSession, source: str, target: str, leaving: Sequence[str] = ()
) -> list[str]:
    """Move any files in ``source`` to ``target`` and return their new paths.

    ``leaving`` lists file names to exclude. If it is non-empty, ``target`` must already exist.
    """
    names = [name for name in children(spark, source) if name not in leaving]
    if leaving or exists(spark, target):
        for name in names:
            move(spark, f"{source}/{name}", f"{target}/{name}")
    elif names:
        make_folder(spark, target.rpartition("/")[0])
        move(spark, source, target)
    return [f"{target}/{name}" for name in names]


@contextmanager
def staging_folder(spark: SparkSession, parent_dir: str) -> Iterator[str]:
    """Yield a new staging directory that is deleted on success and kept on failure."""
    staging_dir = f"{parent_dir}/{generate_unique_name('staged')}"
    make_folder(spark, staging_dir)
    yield staging_dir
    file_system, hadoop_path = _resolve_path(spark, staging_dir)
    file_system.delete(hadoop_path, True)
