"""Test that identical rows, including their ids, are not all sent to a single partition."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import documents, generate_text
from tests.samples import count_values
from trailhouse.llm import runs
from trailhouse.llm.fertility import drop_low_quality
from trailhouse.llm.sharding import write_shards
from trailhouse.session import overridden

N_DUPLICATES = 400
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def docs(spark, tmp_path, small_hot_keys):
    rows = [(None, generate_text(0))] * N_DUPLICATES + [
        (n, generate_text(n)) for n in range(1, 10)
    ]
    documents(spark, *rows).repartition(8).write.parquet(f"{tmp_path}/docs")
    with overridden(spark, LARGE_TABLE_CONF):
        yield spark.read.parquet(f"{tmp_path}/docs")


def assert_complete_and_balanced(result_df, docs):
    result_pdf = result_df.select(
        "doc_id", "text", spark_partition_id().alias("task")
    ).toPandas()
    assert result_pdf["text"].value_counts().to_dict() == count_values(docs, "text")
    assert result_pdf["task"].value_counts().max() < 0.7 * N_DUPLICATES


def test_quality_filter_avoids_skew_and_drops_low_quality_duplicates(spark, docs):
    noisy_df = docs.unionByName(documents(spark, *[(None, "too short")] * 50))
    assert_complete_and_balanced(drop_low_quality(noisy_df), docs)


def test_source_mix_distributes_duplicates_across_partitions(docs):
    assert_complete_and_balanced(runs.build_default_mix(docs).documents(), docs)


def test_write_shards_assigns_unique_slots_to_duplicates(spark, docs, tmp_path):
    write_shards(docs, f"{tmp_path}/shards", 3)
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    assert count_values(shards_df, "row.text") == count_values(docs, "text")
    assert set(count_values(shards_df, "shard", "slot").values()) == {1}
