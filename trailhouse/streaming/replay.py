"""Replay historical data through a streaming job to backfill its tables or test restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size
from pyspark.sql.streaming import StreamingQuery

from trailhouse.operators.ordered import quantile_boundaries
from trailhouse.sources import files
from trailhouse.sources.landing import land_lines
from trailhouse.sources.raw_tree import RawTree
from trailhouse.streaming.launch import MAX_BYTES_PER_TRIGGER


@dataclass(frozen=True)
class Replay:
    """Historical data split into deliveries by arrival time, and the ``stream`` that reads them.

    A delivery is a group of directories moved from ``<folder>/waiting`` to ``<folder>/arrived``.
    """

    stream: DataFrame
    folder: str
    deliveries: Sequence[Sequence[str]]

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        arrival_time: Column,
        base_dir: str,
        parts: int = 3,
        batch_bytes: int | None = MAX_BYTES_PER_TRIGGER,
    ) -> "Replay":
        """Replay a DataFrame as a stream of Parquet files with the same schema.

        Each delivery is read in micro-batches of ``batch_bytes``, in no guaranteed order. If a job
        relies on arrival order, pass None and enough ``parts``: each delivery is then one batch.
        """
        boundaries = lit(quantile_boundaries(df, arrival_time, parts)).cast(
            "array<double>"
        )
        partition_id = size(
            F.filter(boundaries, lambda x: x < arrival_time.cast("double"))
        )
        df.withColumn("part", partition_id).write.partitionBy("part").parquet(
            f"{base_dir}/waiting"
        )
        spark = df.sparkSession
        files.make_folder(spark, f"{base_dir}/arrived")
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        deliveries = [[f"part={n}"] for n in range(parts)]
        return cls(reader.parquet(f"{base_dir}/arrived"), base_dir, deliveries)

    @classmethod
    def of_drops(cls, lines_df: DataFrame, base_dir: str, parts: int = 3) -> "Replay":
        """Replay archived lines as plain and gzip files, read by ``RawTree.stream_lines``."""
        spark = lines_df.sparkSession
        waiting = RawTree(spark, f"{base_dir}/waiting")
        arrived = RawTree(spark, f"{base_dir}/arrived")
        land_lines(lines_df, waiting)
        files.make_folder(spark, arrived.root)
        hour_dirs = [hour.folder for hour in waiting.hours()]
        boundaries = [len(hour_dirs) * i // parts for i in range(parts + 1)]
        deliveries = [hour_dirs[start:end] for start, end in pairwise(boundaries)]
        return cls(arrived.stream_lines(MAX_BYTES_PER_TRIGGER), base_dir, deliveries)

    def halves(self) -> list["Replay"]:
        """Split the deliveries into two consecutive replays to allow a longer pause in between."""
        midpoint = len(self.deliveries) // 2
        parts = self.deliveries[:midpoint], self.deliveries[midpoint:]
        return [replace(self, deliveries=part) for part in parts]

    def run(self, *jobs: Callable[..., StreamingQuery]) -> None:
        """Run the jobs to completion on each delivery, restarting them for the next one."""
        for delivery in self.deliveries:
            self.deliver(delivery)
            for query in [job(self.stream, availableNow=True) for job in jobs]:
                query.awaitTermination()

    def deliver(self, delivery: Sequence[str]) -> None:
        """Move one delivery into the stream's input directory."""
        for dir_name in delivery:
            source = f"{self.folder}/waiting/{dir_name}"
            target = f"{self.folder}/arrived/{dir_name}"
            files.merge_folder(self.stream.sparkSession, source, target)
