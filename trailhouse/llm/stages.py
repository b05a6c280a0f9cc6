"""Checkpointed corpus pipelines that resume after the last completed stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from trailhouse.sources import files
from trailhouse.workspace import generate_unique_name

Stage = tuple[str, Callable[[DataFrame], DataFrame]]

_FINISHED = "_FINISHED"


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], checkpoint_dir: str
) -> dict[str, str]:
    """Checkpoint each stage's output as the next stage's input and return the paths by stage name.

    ``docs`` must be a complete file-backed table. Checkpoints are keyed by a hash of its file
    paths, sizes and modification times, so changed input triggers a full rerun. Changed settings
    require a new ``checkpoint_dir``.

    Each attempt writes to its own directory, and nothing is overwritten or deleted. Checkpoints
    before the last completed one are no longer needed and are omitted if they have expired.
    """
    spark = docs.sparkSession
    root = f"{checkpoint_dir}/input_{_compute_input_version(docs)}"
    stage_dirs = {
        name: f"{root}/{i}_{name}" for i, (name, _) in enumerate(stages, start=1)
    }
    outputs = [
        _find_completed_attempt(spark, stage_dir) for stage_dir in stage_dirs.values()
    ]
    while outputs and not outputs[-1]:
        outputs.pop()
    for name, transform in stages[len(outputs) :]:
        attempt_dir = f"{stage_dirs[name]}/{generate_unique_name('attempt')}"
        transform(spark.read.parquet(outputs[-1]) if outputs else docs).write.parquet(
            attempt_dir
        )
        files.write_text(spark, f"{attempt_dir}/{_FINISHED}")
        outputs.append(attempt_dir)
    return {name: path for name, path in zip(stage_dirs, outputs, strict=True) if path}


def _compute_input_version(docs: DataFrame) -> str:
    file_hash = xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    digest = (
        docs.select(file_hash.alias("file")).distinct().agg(bit_xor("file")).first()[0]
    )
    return f"{(digest or 0) % 2**64:016x}"


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    attempt_dirs = (f"{stage_dir}/{name}" for name in files.children(spark, stage_dir))
    return next(
        (path for path in attempt_dirs if files.exists(spark, f"{path}/{_FINISHED}")),
        None,
    )
