"""Tests for shared helpers: row numbering, cumulative offsets, skew joins and index permutation."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from tests.samples import count_values
from trailhouse.llm.permutation import permute_index
from trailhouse.llm.rows import add_row_numbers, row_key, join_group_rows, with_offsets
from trailhouse.llm.text import map_text_column
from trailhouse.session import overridden


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing and auto-broadcast joins to keep small tables distributed."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield spark


def test_row_numbers_are_consecutive_across_partitions(many_tasks):
    numbered, count = add_row_numbers(many_tasks.range(1000), [desc("id")])
    assert count == 1000
    assert count_values(numbered, "id + number") == {999: 1000}


def test_group_offsets_accumulate_across_partitions(many_tasks):
    df = many_tasks.range(600).selectExpr(
        "id", "least(id % 6, 2) AS key", "id % 7 AS size"
    )
    expected, totals = {}, Counter()
    for row_id, key, size in df.collect():
        expected[row_id, totals[key]] = 1
        totals[key] += size
    assert (
        count_values(with_offsets(df, ["key"], ["id"], "size"), "id", "offset")
        == expected
    )


def test_join_on_skewed_key_keeps_partitions_balanced(many_tasks):
    skewed = many_tasks.range(0, 6000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    joined = join_group_rows(skewed, skewed.groupBy("key").count(), ["key"], "count")
    assert count_values(joined, "count") == {2000: 2000, 1: 4000}
    assert max(count_values(joined, "spark_partition_id()").values()) < 700


def test_only_identical_rows_share_a_key(spark):
    df = spark.sql("VALUES ('a', NULL), (NULL, 'a'), ('a', ''), ('', 'a'), ('a', NULL)")
    assert sorted(count_values(df.select(row_key()), "row_key").values()) == [
        1,
        1,
        1,
        2,
    ]


def test_permutation_is_bijective_for_every_size(spark):
    indices = spark.range(1, 140).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS i"
    )
    permuted = indices.select("n", permute_index(col("i"), col("n"), lit(7)).alias("i"))
    assert count_values(permuted, "n", "i") == count_values(indices, "n", "i")


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key(spark):
    permuted_cols = [permute_index(col("id"), lit(10_007), lit(key)) for key in (0, 1)]
    index, first, second = np.array(
        spark.range(10_007).select("id", *permuted_cols).collect()
    ).T
    for left, right in [(index, first), (first, second), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.05


def test_permutation_does_not_overflow_on_large_tables(spark):
    n = 10**15 + 37
    permuted = spark.range(n - 500, n).select(
        permute_index(col("id"), lit(n), lit(0)).alias("i")
    )
    actual = count_values(permuted, "i")
    assert len(actual) == 500 and 0 <= min(actual) and max(actual) < n


def test_map_text_column_limits_batch_size_for_long_texts(spark):
    texts = spark.range(0, 30, numPartitions=1).selectExpr(
        "repeat('x', 1000000) AS text"
    )
    batch_sizes = map_text_column(
        texts, "text", lambda batch: {"n": [len(batch)] * len(batch)}, "n int"
    )
    assert max(count_values(batch_sizes, "n")) <= 5
