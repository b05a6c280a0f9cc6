"""Test exact deduplication against a reference SQL query that compares full texts."""

import duckdb
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    row_multiset,
)
from tests.samples import count_values
from trailhouse.llm import runs
from trailhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_sorted_runs,
)
from trailhouse.llm.statements import EXACT_DUPLICATES_SQL


def run_reference_query(docs):
    connection = duckdb.connect().register(
        "documents", docs.select("doc_id", "text").toArrow()
    )
    return connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()


def test_exact_duplicates_match_reference_sql(spark, typical):
    expected = run_reference_query(runs.read_table(spark, typical, "documents"))
    assert_same_rows(runs.exact_duplicates(spark, typical), expected)


@pytest.mark.parametrize("fan_in", [2, 3, 8])
def test_edge_cases_across_partitions_match_reference_sql(spark, fan_in):
    docs = make_edge_case_documents(spark).repartition(11)
    assert_same_rows(
        find_exact_duplicates(docs, fan_in).drop("row_key"), run_reference_query(docs)
    )


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    rows = (1, "ab"), (3, "a b"), (2, "a\nb"), (None, " ab"), (4, "a b"), (5, "AB")
    actual = count_values(
        find_exact_duplicates(documents(spark, *rows)), "keep_id", "group_size", "kept"
    )
    assert actual == {
        (2, 4, True): 1,
        (2, 4, False): 3,
        (4, 1, True): 1,
        (5, 1, True): 1,
    }


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    docs = make_edge_case_documents(spark)
    deduped_df = drop_exact_duplicates(docs)
    assert row_multiset(deduped_df) <= row_multiset(docs)
    assert count_values(deduped_df, "doc_id") == dict.fromkeys(
        [-4, 1, 3, 7, 8, 9, 10, 11, 12, None], 1
    )


def test_merge_shuffles_once_per_level_and_keeps_hash_collisions_separate(spark):
    digests_df = spark.sql(
        """SELECT id AS doc_id, id AS row_no, id AS partition, X'00' AS row_key, 1 AS n_chars,
                  X'FFFFFFFF' AS digest, id % 2 AS check, 1 AS n_bytes
           FROM range(16)"""
    )
    merged_df = merge_sorted_runs(digests_df, fan_in=2)
    assert (
        get_physical_plan(merged_df).lower().count("shufflepartitionidpassthrough") == 3
    )
    assert count_values(merged_df, "keeper.doc_id", "group_size") == {
        (0, 8): 1,
        (1, 8): 1,
    }
