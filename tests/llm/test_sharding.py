"""Tests that shards are balanced, have contiguous slots and are reproducible."""

import time
import zlib
from collections import Counter
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq

from tests.llm.corpus import documents, make_edge_case_documents, row_multiset
from tests.samples import count_values, list_data_files, records
from trailhouse.llm import runs
from trailhouse.llm.sharding import assign_shards, write_shards
from trailhouse.session import overridden


def test_sharding_run_distributes_all_documents_evenly(spark, typical):
    docs = records(runs.read_table(spark, typical, "documents"))
    result = runs.shuffled_shards(spark, typical)
    contents = [(row["doc_id"], row["text"].encode()) for row in docs]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows") for doc_id, text in contents
    )
    assert count_values(result, "doc_id", "size", "text_crc32", "law") == expected
    assert count_values(result, "shard", "slot") == {
        (i % 24, i // 24): 1 for i in range(len(docs))
    }
    assert abs(result.stat.corr("doc_id", "slot")) < 0.1


def test_sharding_run_computes_result_from_written_shards(spark, tmp_path):
    documents(spark, (1, "one"), (1, "one"), (2, None), (None, "é")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = runs.shuffled_shards(spark, str(tmp_path))
    assert all("/shard=" in file for file in result.inputFiles())
    assert count_values(spark.read.parquet(*result.inputFiles()), "row.text") == {
        "one": 2,
        None: 1,
        "é": 1,
    }
    assert count_values(result, "doc_id", "size") == {
        (1, 11): 2,
        (2, 8): 1,
        (None, 10): 1,
    }


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    docs = make_edge_case_documents(spark)

    def get_assignments(df, seed):
        return count_values(assign_shards(df, 4, seed=seed), "row_key", "shard", "slot")

    assert (
        get_assignments(docs.repartition(5), 0)
        == get_assignments(docs, 0)
        != get_assignments(docs, 1)
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    output_dir = tmp_path / "shards"
    write_shards(docs, str(output_dir), 4)
    assert row_multiset(
        spark.read.parquet(str(output_dir)).select("row.*")
    ) == row_multiset(docs)
    for shard in range(4):
        files = sorted((output_dir / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == [*range(len(range(shard, docs.count(), 4)))]


def test_write_shards_cleans_up_text_shuffle_files(spark, tmp_path):
    text_expr = "concat_ws(' ', transform(sequence(1, 30), n -> sha2(string(id * 30 + n), 256)))"
    spark.range(2000).selectExpr("id AS doc_id", f"{text_expr} AS text").write.parquet(
        f"{tmp_path}/in"
    )
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file for root in local_dirs for file in Path(root).glob("*/shuffle_*.data")
        }

    def sum_file_sizes(files):
        total = 0
        for file in files:
            with suppress(FileNotFoundError):
                total += file.stat().st_size
        return total

    existing_files = list_shuffle_files()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        write_shards(spark.read.parquet(f"{tmp_path}/in"), f"{tmp_path}/shards", 4)
    # Poll because Spark removes shuffle files asynchronously.
    max_bytes = sum_file_sizes(list_data_files(tmp_path / "in")) / 4
    deadline = time.monotonic() + 5
    while (
        sum_file_sizes(list_shuffle_files() - existing_files) >= max_bytes
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert sum_file_sizes(list_shuffle_files() - existing_files) < max_bytes
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 2000
