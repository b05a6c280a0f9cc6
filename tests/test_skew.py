"""Test that skew handling preserves results and distributes hot key rows across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit, sha1, spark_partition_id

from tests.samples import count_values, facts
from trailhouse.operators import skew
from trailhouse.operators.ordered import KeyWindows, as_of_join, apply_per_key
from trailhouse.operators.pages import sequence_page_views
from trailhouse.operators.skew import HotKeys, lookup_join, replicate_rows, salted_join
from trailhouse.session import overridden
from trailhouse.streaming.conversions import ClickConversionJob

N_ROWS = 600_000


@pytest.fixture
def as_if_huge(spark):
    """Simulate large inputs by disabling auto broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def one_hot_third(spark):
    return spark.range(N_ROWS, numPartitions=32).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )


@pytest.fixture
def few(spark):
    """Return a small DataFrame where key 0 has half of the rows and many rows tie on ``time``."""
    return spark.range(300).selectExpr(
        "if(id % 2 = 0, 0, id % 80) AS key", "id % 37 AS time", "id"
    )


def largest_task_share(df):
    sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    counts = sizes.field("counts").to_pylist()
    return max(counts) / sum(counts)


def test_only_skewed_key_is_detected_as_hot(one_hot_third):
    hot_keys = HotKeys.find(one_hot_third, ["key"])
    assert count_values(
        one_hot_third.filter(hot_keys.is_hot).select("key").distinct(), "key"
    ) == {-1: 1}
    assert not HotKeys.find(one_hot_third, ["id"])


def test_hot_key_requires_minimum_fraction_of_rows(few, small_hot_keys, monkeypatch):
    assert len(HotKeys.find(few, ["key"]).salts) == 1
    monkeypatch.setattr(skew, "HOT_FROM_ROWS", 1)
    assert len(HotKeys.find(few, ["key"]).salts) == 41
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 10)
    assert count_values(few.filter(HotKeys.find(few, ["key"]).is_hot), "key") == {
        0: 150
    }


def test_session_with_identical_timestamps_is_split_across_tasks(
    spark, as_if_huge, small_hot_keys
):
    crawler_df = facts(spark, *({"page_url": f"/{n:04d}"} for n in range(3000)))
    views_df = sequence_page_views(crawler_df)
    assert (
        views_df.filter("int(substr(next.page, 2)) = int(substr(page, 2)) + 1").count()
        == 2999
    )
    assert largest_task_share(views_df) < 0.1


def test_hot_session_conversion_pairs_are_split_across_tasks(
    spark, as_if_huge, tmp_path
):
    facts_df = facts(
        spark, *[{"action": "click"}] * 4000, *[{"action": "purchase"}] * 10
    )
    steps_df = facts_df.selectExpr(
        "session_id", "action", "click_id", "event_time", "1L AS count"
    )
    pairs_df = ClickConversionJob(spark, str(tmp_path))._new_pairs(
        steps_df, steps_df.limit(0)
    )
    assert pairs_df.count() == 40_000 and largest_task_share(pairs_df) < 0.15


def test_salted_join_splits_duplicate_rows_across_tasks(
    spark, as_if_huge, one_hot_third
):
    lookup_df = spark.range(-1, N_ROWS).selectExpr("id AS key", "id * 2 AS double")
    joined_df = salted_join(one_hot_third.select("key"), lookup_df, ["key"])
    assert joined_df.filter("double = key * 2").count() == N_ROWS
    assert largest_task_share(joined_df) < 0.1


def test_lookup_join_supports_aqe_skew_split_with_aggregated_lookup(
    spark, as_if_huge, one_hot_third
):
    conf_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with overridden(spark, {f"spark.sql.adaptive.{key}": "100k" for key in conf_keys}):
        df = one_hot_third.withColumn("payload", sha1(col("id").cast("string")))
        assert (
            largest_task_share(lookup_join(df, df.groupBy("key").count(), ["key"]))
            < 0.1
        )


def test_window_over_hot_key_is_split_across_tasks(as_if_huge, one_hot_third):
    numbered_df = apply_per_key(
        one_hot_third,
        ["key"],
        lambda df, windows: windows.with_running(df, ["id"], "n", lit(1)),
    )
    assert numbered_df.filter("n = if(key = -1, id / 3 + 1, 1)").count() == N_ROWS
    assert largest_task_share(numbered_df) < 0.1


def test_row_replication_is_split_across_tasks(spark, as_if_huge):
    copies_df = replicate_rows(
        spark.range(2).selectExpr("id", "id * 1234567 + 1 AS n"), "n"
    )
    assert count_values(copies_df.groupBy("id").count(), "id", "count") == {
        (0, 1): 1,
        (1, 1234568): 1,
    }
    assert largest_task_share(copies_df) < 0.3


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(few, keys):
    windows, order = KeyWindows(keys), ["time", "id"]
    sliced_df = windows.with_running(
        windows.with_neighbours(few, order), order, "sum", col("id")
    )
    sliced_df = windows.with_running(
        sliced_df, order, "least", col("id"), F.min, descending=True
    )
    asc_window = Window.partitionBy(*keys).orderBy(*order)
    native_df = few.withColumns(
        {
            "previous": lag("id").over(asc_window),
            "next": lead("id").over(asc_window),
            "sum": F.sum("id").over(asc_window),
            "least": F.min("id").over(
                Window.partitionBy(*keys).orderBy(desc("time"), "id")
            ),
        }
    )
    expected = count_values(native_df, "id", "previous", "next", "sum", "least")
    assert (
        count_values(
            sliced_df, "id", "previous.id AS p", "next.id AS n", "sum", "least"
        )
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_match(few, small_hot_keys, forward):
    right_df = few.filter("id % 7 = 0").withColumnRenamed("id", "mark")
    right_rows = right_df.collect()

    def find_nearest(key, time):
        matches = [(row.time, row.mark) for row in right_rows if row.key == key]
        if forward:
            return min(
                (match for match in matches if match[0] >= time), default=(None, None)
            )[1]
        return max(
            (match for match in matches if match[0] <= time), default=(None, None)
        )[1]

    joined_df = as_of_join(few, right_df, ["key"], "time", "found", forward)
    expected = {(row.id, find_nearest(row.key, row.time)): 1 for row in few.collect()}
    assert count_values(joined_df, "id", "found.mark") == expected
