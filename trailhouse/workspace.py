"""Store intermediate results in shared storage so they survive executor loss.

The workspace is the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trailhouse.session import is_local_mode

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_workspace_root(spark: SparkSession) -> str:
    """Return the shared workspace directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="trailhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def generate_unique_name(label: str) -> str:
    """Return a name that is unique across runs and valid for a directory or database."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def generate_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the workspace."""
    return f"{get_workspace_root(spark)}/{generate_unique_name(label)}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate its lineage with a reliable checkpoint."""
    get_workspace_root(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet to truncate lineage and give the optimizer accurate sizes."""
    path = generate_workspace_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions in a ``with`` block, then unpersist it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
