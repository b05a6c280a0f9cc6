"""Tests for compaction, hot tables, tiering, the daily summary and the storage usage report."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from tests.comparing import assert_same_rows, connect
from tests.samples import (
    SimulatedCrash,
    count_values,
    list_data_files,
    drop,
    events,
    facts,
    line,
    records,
    stopping_at,
    utc,
)
from trailhouse.jobs.compaction import FileSizeRange, compact
from trailhouse.jobs.daily_summary import DailySummary
from trailhouse.jobs.footprint import compute_daily_storage_usage
from trailhouse.jobs.hot_tables import HotTables, write_bucketed_facts
from trailhouse.jobs.tables import fact_table, user_table
from trailhouse.jobs.tiering import FactTiers
from trailhouse.jobs.user_repair import repair_users
from trailhouse.operators.parsing import with_event_ts
from trailhouse.operators.star import to_daily_users
from trailhouse.periods import Day
from trailhouse.plans import shop
from trailhouse.plans.storage import runs
from trailhouse.sources import files
from trailhouse.sources.catalog import register_table
from trailhouse.sources.managed import ManagedTable
from trailhouse.sources.partitioned import PartitionedTable
from trailhouse.sources.raw_tree import RawTree

THIRD, FOURTH, FIFTH = (Day("2025", "01", day) for day in ("03", "04", "05"))


@pytest.fixture
def database(spark, tmp_path):
    return shop.create_run_database(spark, str(tmp_path), "upkeep")


def many_facts(spark):
    numbered_df = facts(spark, {}).withColumn(
        "n", explode(sequence(lit(1), lit(20_000)))
    )
    return numbered_df.withColumn("click_id", expr("sha2(string(n), 256)")).drop("n")


def test_compaction_writes_one_file_per_small_partition(spark, data_dir):
    result_df = runs.compact_files(spark, data_dir)
    expected = connect(data_dir).sql(
        """SELECT year, month, day, count(*) AS n_rows, count(DISTINCT click_id) AS n_click_ids,
                  sum(coalesce(cardinality(attrs), 0))::BIGINT AS n_attr_entries,
                  1::BIGINT AS files_after
           FROM stored_facts GROUP BY year, month, day"""
    )
    assert_same_rows(result_df.drop("files_before"), expected.to_arrow_table())
    assert result_df.filter("n_rows >= 100 AND files_before < 4").isEmpty()


def test_compaction_merges_small_files_splits_large_ones_and_skips_the_rest(
    spark, tmp_path
):
    table = fact_table(spark, str(tmp_path))
    facts_df = many_facts(spark)
    for day, n_files in ((THIRD, 40), (FOURTH, 1)):
        facts_df.drop(*Day._fields).repartition(n_files).write.parquet(
            table.folder(day)
        )
    table.append(facts(spark, {"day": "05"}))
    counts_before = count_values(table.read(), "click_id", "day")
    unchanged_files = list_data_files(table.folder(FIFTH))

    size_range = FileSizeRange(smallest=100_000, largest=400_000)
    assert compact(table, size_range) == [THIRD, FOURTH]
    assert compact(table, size_range) == []
    assert count_values(table.read(), "click_id", "day") == counts_before
    assert list_data_files(table.folder(FIFTH)) == unchanged_files
    for file in list_data_files(table.path) - unchanged_files:
        assert size_range.smallest <= file.stat().st_size <= size_range.largest


def test_compaction_recovers_partially_overwritten_partition(spark, tmp_path):
    table = fact_table(spark, str(tmp_path))
    for _ in range(3):
        table.append(facts(spark, {}, {"user_id": None}))
    with stopping_at(PartitionedTable, "_overwrite"), pytest.raises(SimulatedCrash):
        compact(table)
    facts(spark).drop(*Day._fields).write.parquet(
        table.folder(FOURTH), mode="overwrite"
    )
    compact(table)
    assert count_values(table.read(), "user_id") == {"u1": 3, None: 3}
    assert len(list_data_files(table.path)) == 1


@pytest.mark.parametrize("move", [2, 4])
def test_compaction_commits_staged_files_after_crash(spark, tmp_path, move):
    table = fact_table(spark, str(tmp_path))
    size_range = FileSizeRange(100_000, 400_000)
    table.append(many_facts(spark))
    with stopping_at(files, "move", move), pytest.raises(SimulatedCrash):
        compact(table, size_range)
    assert compact(table, size_range) == []
    # The UUID in a part file's name identifies the write that produced it.
    files_per_write = Counter(
        file.name.split("-")[2] for file in list_data_files(table.path)
    )
    assert sorted(files_per_write.values()) == [1, 6]
    assert count_values(table.read(), "click_id") == count_values(
        many_facts(spark), "click_id"
    )


def test_compaction_raises_when_size_range_cannot_be_met(spark, tmp_path):
    table = fact_table(spark, str(tmp_path))
    table.append(facts(spark, {}))
    with pytest.raises(RuntimeError, match="cannot be met"):
        compact(table, FileSizeRange(smallest=500, largest=1000))
    assert table.read().count() == 1


def test_hot_load_rejects_oversized_values_instead_of_truncating(
    spark, database, tmp_path
):
    hot = HotTables(spark, database, buckets=2)
    oversized = {"user_id": "x" * 64 + " ", "page_url": "/" * 2049}
    at_max_length = {"user_id": "\U0001f600" * 64, "attrs": {"a": "1"}}
    hot.load_facts(facts(spark, at_max_length, oversized, {"day": "09"}), THIRD, FIFTH)
    assert count_values(hot.facts.read(), "click_id", "typeof(attrs)") == {
        ("id0", "variant"): 1
    }
    [rejected] = records(hot.rejected_facts.read())
    assert (
        rejected["too_wide"] == list(oversized)
        and rejected["user_id"] == oversized["user_id"]
    )
    assert "varchar(2048)" in count_values(
        spark.sql(f"DESCRIBE {hot.facts.name}"), "data_type"
    )
    for file in list_data_files(tmp_path):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_hot_reload_overwrites_only_requested_date_range(spark, database):
    hot = HotTables(spark, database, buckets=2)
    hot.load_facts(
        facts(spark, {"day": "03"}, {"day": "04"}, {"day": "05"}), THIRD, FIFTH
    )
    hot.load_facts(facts(spark, {"day": "05"}, {"day": "05"}), FOURTH, FIFTH)
    for stored_df in (hot.facts.read(), hot.facts.read_by_file()):
        assert count_values(stored_df, "day") == {"03": 1, "05": 2}


def test_fully_rejected_partition_is_quarantined_and_cleared_on_reload(spark, database):
    hot = HotTables(spark, database, buckets=2)
    for action, n_hot, n_rejected in (
        ("x" * 65, 0, 1),
        ("view", 1, 0),
        ("x" * 65, 0, 1),
    ):
        hot.load_facts(facts(spark, {"action": action}), THIRD, FIFTH)
        assert (hot.facts.read().count(), hot.rejected_facts.read().count()) == (
            n_hot,
            n_rejected,
        )


@pytest.mark.parametrize("step", ["_insert", "drop"])
def test_rollover_writes_only_changed_partitions_and_drops_expired_ones(
    spark, database, tmp_path, step
):
    lake = fact_table(spark, str(tmp_path / "lake"))
    hot = HotTables(spark, database, buckets=2)
    lake.append(
        facts(
            spark, {"day": "02"}, {"day": "02", "action": "x" * 65}, {"day": "03"}, {}
        )
    )
    hot.roll_facts(lake.read(), FOURTH, n_days=3)
    unchanged_files = {
        file for file in list_data_files(tmp_path / database) if "day=03" in file.parts
    }
    lake.append(facts(spark, {}, {"day": "05"}, {"day": "06"}))
    with stopping_at(ManagedTable, step, 2), pytest.raises(SimulatedCrash):
        hot.roll_facts(lake.read(), FIFTH, n_days=3)
    assert hot.roll_facts(lake.read(), FIFTH, n_days=3) == [FOURTH, FIFTH]
    assert hot.roll_facts(lake.read(), FIFTH, n_days=3) == []
    assert count_values(hot.facts.read(), "day") == {"03": 1, "04": 2, "05": 1}
    stored_files = list_data_files(tmp_path / database)
    assert set() < unchanged_files < stored_files and not any(
        "day=02" in file.parts for file in stored_files
    )


def test_hot_user_load_does_not_require_facts(spark, awkward, tmp_path):
    shop.read_daily_users(spark, awkward).write.parquet(
        f"{tmp_path}/stored_users.parquet"
    )
    assert not runs.hot_user_load(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("write", [1, 2])
def test_repair_users_preserves_ip_addresses_and_consistent_partitions(
    spark, tmp_path, write
):
    users = user_table(spark, str(tmp_path))
    overrides = (
        {"day": "03", "ip": "a"},
        {"event_time": "7", "ip": "b"},
        {"day": "05", "ip": "c"},
    )
    users.append(to_daily_users(with_event_ts(events(spark, *overrides))))
    unchanged_files = list_data_files(users.folder(THIRD))
    facts_df = facts(spark, {"day": "03"}, {}, {"user_id": None, "event_time": None})
    with stopping_at(PartitionedTable, "_write", write), pytest.raises(SimulatedCrash):
        repair_users(users, facts_df)
    repair_users(users, facts_df)
    assert set(
        count_values(users.read(), "day", "user_id", "hour(first_seen)", "ip")
    ) == {
        ("03", "u1", 5, "a"),
        ("04", "u1", 5, "b"),
        ("04", None, None, None),
    }
    files_after_repair = list_data_files(users.path)
    assert repair_users(users, facts_df).isEmpty()
    assert unchanged_files < files_after_repair == list_data_files(users.path)


def test_reload_overwrites_hot_users_and_rejected_users(spark, database):
    hot = HotTables(spark, database)
    for overrides in (
        [{"user_id": "old"}],
        [{}, {"day": "05"}, {"user_id": "u2", "ip": "9" * 65}],
    ):
        hot.load_users(to_daily_users(with_event_ts(events(spark, *overrides))))
    assert count_values(hot.users.read(), "user_id") == {"u1": 1}
    assert count_values(hot.rejected_users.read(), "user_id", "too_wide[0]") == {
        ("u2", "ip"): 1
    }


def test_each_user_hashes_to_one_bucket(spark, data_dir):
    result_df = runs.write_clustered(spark, data_dir)
    expected = connect(data_dir).sql(
        """SELECT user_id, 1::BIGINT AS n_buckets, count(*) AS n_rows,
                  min(event_time)::TIMESTAMP AS first_event,
                  max(event_time)::TIMESTAMP AS last_event
           FROM stored_facts GROUP BY user_id"""
    )
    assert_same_rows(result_df.drop("bucket"), expected.to_arrow_table())
    assert result_df.filter("bucket != pmod(hash(user_id), 32)").isEmpty()


def test_bucketed_facts_are_sorted_by_time_and_aggregate_without_shuffle(
    spark, awkward, database, tmp_path
):
    table = write_bucketed_facts(
        shop.facts(spark, awkward), f"{database}.by_user", buckets=4
    )
    for file in list_data_files(tmp_path):
        event_times = pq.read_table(file)["event_time"].drop_null().to_pylist()
        assert event_times == sorted(event_times)
    plan = (
        spark.sql(f"EXPLAIN SELECT user_id, count(*) FROM {table.name} GROUP BY 1")
        .first()
        .plan
    )
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_tier_advance_evicts_expired_rows_and_loads_new_partitions(
    spark, database, tmp_path
):
    lake = fact_table(spark, str(tmp_path))
    table_name = f"{database}.lake"
    oldest_fact = {"day": "03", "event_time": utc("2025-01-03")}
    lake.append(facts(spark, oldest_fact, {}, {"event_time": None}))
    register_table(lake, table_name)
    tiers = FactTiers(spark, table_name, database, hot_span=timedelta(days=1))
    tiers.fill(utc("2025-01-04"))
    assert set(count_values(tiers.hot.read(), "click_id")) == {"id0", "id1"}

    lake.append(
        facts(spark, {"day": "05", "event_time": utc("2025-01-05"), "click_id": "new"})
    )
    register_table(lake, table_name)
    tiers.advance(utc("2025-01-05"))
    assert set(count_values(tiers.hot.read(), "click_id")) == {"id1", "new"}
    assert count_values(tiers.read(), "tier") == {"hot": 2, "cold": 2}
    with pytest.raises(ValueError, match="cutoff"):
        tiers.advance(utc("2025-01-04"))


def test_tiered_view_returns_each_fact_once_between_advances(spark, database, tmp_path):
    lake = fact_table(spark, str(tmp_path / "lake"))
    table_name = f"{database}.lake"
    lake.append(facts(spark, {"day": "03"}, {}))
    register_table(lake, table_name)
    tiers = FactTiers(spark, table_name, database)
    tiers.fill(utc("2025-01-05"))
    unchanged_files = {
        file for file in list_data_files(tmp_path / database) if "day=03" in file.parts
    }

    lake.append(
        facts(spark, {"click_id": "same day"}, {"click_id": "new day", "day": "05"})
    )
    register_table(lake, table_name)
    assert count_values(tiers.read(), "tier") == {"hot": 1, "cold": 3}
    with stopping_at(ManagedTable, "drop"), pytest.raises(SimulatedCrash):
        tiers.advance(utc("2025-01-05"))
    compact(lake)
    assert count_values(tiers.read(), "click_id") == count_values(
        lake.read(), "click_id"
    )
    tiers.advance(utc("2025-01-05"))
    assert count_values(tiers.read(), "tier") == {"hot": 4}
    assert set() < unchanged_files < list_data_files(tmp_path / database)
    plan = (
        spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {database}.all_facts").first().plan
    )
    assert "PartitionFilters: [NOT array_contains(Subquery" in plan


@pytest.mark.parametrize("write", [1, 2])
def test_summary_refresh_rewrites_only_affected_event_days(spark, tmp_path, write):
    summary = DailySummary(spark, str(tmp_path))
    on_time_rows = {"day": "03", "event_time": utc("2025-01-03")}, {}
    facts_df = facts(
        spark, *on_time_rows, {"day": "05"}, {"day": "05", "event_time": None}
    )
    summary.refresh(facts_df, [THIRD, FOURTH])
    unchanged_files = list_data_files(summary.table.folder((THIRD.to_date(),)))
    with stopping_at(PartitionedTable, "_write", write), pytest.raises(SimulatedCrash):
        summary.refresh(facts_df, [FIFTH])
    summary.refresh(facts_df, [FIFTH])
    assert set(
        count_values(
            summary.table.read(), "event_day", "n_events", "n_users", "last_arrival"
        )
    ) == {
        (date(2025, 1, 3), 1, 1, date(2025, 1, 3)),
        (date(2025, 1, 4), 2, 1, date(2025, 1, 5)),
        (None, 1, 1, date(2025, 1, 5)),
    }
    summary.refresh(facts(spark, *on_time_rows), [FIFTH])
    assert count_values(summary.table.read(), "n_events") == {1: 2}
    assert list_data_files(summary.table.folder((THIRD.to_date(),))) == unchanged_files


def test_storage_usage_matches_file_system(spark, tmp_path):
    drop(tmp_path, "raw/2025/01/04/05/a.json", line(), line())
    drop(tmp_path, "raw/2025/01/04/06/b.json.gz", line())
    table = fact_table(spark, str(tmp_path))
    table.append(facts(spark, {}))
    raw_bytes = sum(file.stat().st_size for file in Path(tmp_path).rglob("*.json*"))
    fact_bytes = sum(file.stat().st_size for file in list_data_files(table.path))
    usage_df = compute_daily_storage_usage(
        RawTree(spark, str(tmp_path / "raw")), {"facts": table}
    )
    assert set(
        count_values(usage_df, "day", "dataset", "n_files", "n_bytes", "share_of_raw")
    ) == {
        ("04", "raw", 2, raw_bytes, 1.0),
        ("04", "facts", 1, fact_bytes, fact_bytes / raw_bytes),
    }


def test_storage_footprint_counts_original_source_files(spark, data_dir):
    query = """SELECT split_part(object_key, '/', 4), count(DISTINCT object_key),
                      sum(strlen(line) + 1) FILTER (NOT ends_with(object_key, '.gz'))
               FROM raw_lines GROUP BY ALL"""
    expected = sorted(connect(data_dir).sql(query).fetchall())
    raw_usage = (
        runs.storage_footprint(spark, data_dir)
        .filter("dataset = 'raw'")
        .orderBy("day")
        .collect()
    )
    assert [(row.day, row.n_files) for row in raw_usage] == [
        day_stats[:2] for day_stats in expected
    ]
    assert all(
        row.n_bytes >= plain_bytes
        for row, (*_, plain_bytes) in zip(raw_usage, expected)
    )
