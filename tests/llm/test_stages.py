"""Tests for checkpointing and resuming pipeline stages."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import documents
from tests.samples import count_values
from trailhouse.llm.stages import run_stages


class FakePipeline:
    """Three stages that each append their name to the text. One can be set to fail during its write."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.started = ""

    def add(self, *rows):
        documents(self.spark, *rows).write.mode("append").parquet(f"{self.folder}/in")

    def run(self, failing=None):
        def make_stage(name):
            def transform(docs):
                self.started += name
                suffix_expr = (
                    "string(raise_error('stopped'))" if name == failing else f"'{name}'"
                )
                return docs.selectExpr(f"text || {suffix_expr} AS text")

            return name, transform

        docs = self.spark.read.parquet(f"{self.folder}/in")
        return run_stages(docs, list(map(make_stage, "abc")), f"{self.folder}/out")

    def texts(self):
        return count_values(self.spark.read.parquet(self.run()["c"]), "text")


@pytest.fixture
def trial(spark, tmp_path):
    pipeline = FakePipeline(spark, tmp_path)
    pipeline.add((1, "x"), (1, "x"))
    return pipeline


def test_rerun_resumes_from_failed_stage(trial):
    with pytest.raises(PySparkException, match="stopped"):
        trial.run(failing="b")
    assert trial.texts() == trial.texts() == {"xabc": 2}
    assert trial.started == "abbc"


def test_changed_input_invalidates_checkpoints(trial):
    trial.run()
    trial.add((2, "y"))
    assert trial.texts() == {"xabc": 2, "yabc": 1}


def test_expired_upstream_checkpoint_is_not_recomputed(trial):
    Path(trial.run()["a"], "_FINISHED").unlink()
    assert list(trial.run()) == ["b", "c"]
    assert trial.started == "abc"
