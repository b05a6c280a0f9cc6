"""Shared configuration for starting streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trailhouse.session import overridden, parallelism

# Default input size limit per micro-batch, since jobs cache each batch.
MAX_BYTES_PER_TRIGGER = 16 << 30

# For state that grows with data volume and would not fit in executor heap memory.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LaunchConfig:
    """A job's root directory and its arguments for ``DataStreamWriter.trigger``.

    The checkpoint is stored alongside the job's tables because they are kept or reset together.
    """

    root: str
    trigger: Mapping[str, object] = field(default_factory=dict)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def each_batch(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
        spark_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and its ID. A restart may replay a batch."""
        spark = stream_df.sparkSession
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).outputMode(mode)
        if self.trigger:
            writer = writer.trigger(**self.trigger)
        state_partition_conf = {"spark.sql.shuffle.partitions": str(parallelism(spark))}
        with overridden(spark, {**state_partition_conf, **(spark_conf or {})}):
            return writer.foreachBatch(write_batch).start()
