"""Tests for raw data sources, table storage, catalog registration and report exports."""

import gzip
import zlib
from functools import reduce
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tests.samples import (
    SimulatedCrash,
    count_values,
    list_data_files,
    drop,
    facts,
    line,
    stopping_at,
)
from trailhouse import workspace
from trailhouse.jobs.registration import CatalogRegistrar
from trailhouse.jobs.tables import fact_table
from trailhouse.periods import Day, Hour
from trailhouse.schemas import TEXT, columns
from trailhouse.sources import files
from trailhouse.sources.batches import BatchTable, KeyedTable
from trailhouse.sources.landing import land_lines
from trailhouse.sources.literals import literal_dataframe
from trailhouse.sources.objects import ObjectStore
from trailhouse.sources.raw_tree import RawTree
from trailhouse.sources.results import export_report

KEY_VALUE_SCHEMA = columns(key=TEXT, value=TEXT)


def test_hour_range_reads_only_matching_partitions(spark, tmp_path):
    drop(tmp_path, "feed/2024/12/31/23/a.json", "plain", "")
    drop(tmp_path, "feed/2025/01/01/02/b +5%.json.gz", "packed")
    drop(tmp_path, "feed/2025/01/01/03/c.json", "too late")
    drop(tmp_path, "feed/2024/13/01/00/d.json", "no such hour")
    tree = RawTree(spark, str(tmp_path / "feed"))
    lines_df = tree.lines(
        tree.hours(Hour.parse("2024/12/31/00"), Hour.parse("2025/01/01/02"))
    )
    assert len(lines_df.inputFiles()) == 2
    assert set(count_values(lines_df, "source_file", "line", "hour")) == {
        ("feed/2024/12/31/23/a.json", "plain", "23"),
        ("feed/2024/12/31/23/a.json", "", "23"),
        ("feed/2025/01/01/02/b +5%.json.gz", "packed", "02"),
    }


def make_raw_lines(spark, key, n_lines):
    return spark.range(1, n_lines + 1).selectExpr(
        f"'{key}' AS object_key", "id AS line_no", "string(id) AS line"
    )


def test_land_lines_splits_large_objects_and_preserves_existing_files(spark, tmp_path):
    tree = RawTree(spark, str(tmp_path))
    land_lines(
        make_raw_lines(spark, "feed/2025/01/04/05/long.json.gz", 25),
        tree,
        lines_per_file=10,
    )
    land_lines(make_raw_lines(spark, "feed/2025/01/04/05/short.json", 2), tree)
    gzip_files, [text_file] = sorted(tmp_path.rglob("*.gz")), tmp_path.rglob("*.txt")
    assert len(gzip_files) == 3 and text_file.parent == tmp_path / "2025/01/04/05"
    assert gzip.decompress(gzip_files[2].read_bytes()) == b"21\n22\n23\n24\n25\n"
    assert text_file.read_text() == "1\n2\n"
    assert tree.lines(tree.hours()).count() == 27


def test_land_lines_preserves_byte_order_mark_on_any_line(spark, tmp_path):
    keys = [f"feed/2025/01/04/05/{name}" for name in ("a.json", "b.json", "c.json.gz")]
    lines_df = reduce(DataFrame.union, (make_raw_lines(spark, key, 3) for key in keys))
    lines_df = lines_df.withColumn("line", expr("if(line_no = 2, '{}', '\ufeff{}')"))
    tree = RawTree(spark, str(tmp_path))
    land_lines(lines_df, tree)
    assert count_values(tree.lines(tree.hours()), "line") == {"{}": 3, "\ufeff{}": 6}


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_object_store_round_trips_objects_by_exact_key(spark, tmp_path, split_bytes):
    store = ObjectStore(spark, str(tmp_path / "with space"), split_bytes)
    keys = ["f/a.json", "f/_b [1]*%20.json", "f/c.json.gz"]
    lines_df = reduce(
        DataFrame.union, (make_raw_lines(spark, key, 25) for key in keys)
    ).replace("2", "")
    store.put(lines_df)
    drop(tmp_path, "with space/f/empty.json")
    assert (
        gzip.decompress((tmp_path / "with space" / keys[2]).read_bytes())[:5]
        == b"1\n\n3\n"
    )
    missing_keys = [
        "f",
        "f/",
        "f/*.json",
        "f//a.json",
        "f/../f/a.json",
        "f/a.json/x",
        f"f/{'é' * 200}",
    ]
    key_rows = [(key,) for key in (*keys, "f/empty.json", *missing_keys)]
    sizes_df = store.sizes(literal_dataframe(spark, key_rows, columns(object_key=TEXT)))
    assert set(count_values(sizes_df.filter("n_bytes IS NULL"), "object_key")) == set(
        missing_keys
    )
    assert count_values(store.lines(sizes_df), "object_key", "line") == count_values(
        lines_df, "object_key", "line"
    )


def test_large_object_round_trips_as_multi_member_gzip(spark, tmp_path):
    store = ObjectStore(spark, str(tmp_path))
    lines_df = make_raw_lines(spark, "f/a.json.gz", 10_000)
    store.put(lines_df)
    gzip_bytes = (tmp_path / "f/a.json.gz").read_bytes()
    expected_bytes = "".join(f"{n}\n" for n in range(1, 10_001)).encode()
    assert gzip.decompress(gzip_bytes) == expected_bytes
    assert (
        len(zlib.decompressobj(wbits=31).decompress(gzip_bytes))
        < len(expected_bytes) / 2
    )
    sizes_df = store.sizes(lines_df.select("object_key").distinct())
    assert count_values(store.lines(sizes_df), "line") == count_values(lines_df, "line")
    assert count_values(spark.read.text(f"{tmp_path}/f"), "value") == count_values(
        lines_df, "line"
    )


def test_land_lines_rejects_key_without_valid_hour(spark, tmp_path):
    with pytest.raises(ValueError, match="expected YYYY MM DD HH"):
        land_lines(
            make_raw_lines(spark, "feed/2025/../../05/a.json", 1),
            RawTree(spark, str(tmp_path)),
        )


def test_replace_overwrites_only_affected_partitions(spark, tmp_path):
    table = fact_table(spark, str(tmp_path))
    table.append(facts(spark, {"day": "01"}, {"day": "02"}, {"day": "03"}))
    unchanged_files = list_data_files(table.folder(Day.parse("2025-01-01")))
    table.replace(
        facts(spark, {"day": "02", "click_id": "new"}), [Day.parse("2025-01-03")]
    )
    assert count_values(table.read(), "day", "click_id") == {
        ("01", "id0"): 1,
        ("02", "new"): 1,
    }
    assert list_data_files(table.folder(Day.parse("2025-01-01"))) == unchanged_files


def test_append_does_not_commit_files_from_crashed_write(spark, tmp_path):
    table = fact_table(spark, str(tmp_path))
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202501040500_0001_m_000000"
    facts(spark, {"click_id": "abandoned"}).write.parquet(
        orphaned_task_dir, partitionBy=Day._fields
    )
    table.append(facts(spark, {"click_id": "wanted"}))
    assert count_values(table.read(), "click_id") == {"wanted": 1}


@pytest.mark.parametrize("move", [1, 2, 3])
def test_append_once_is_idempotent_after_crash(spark, tmp_path, move):
    table = fact_table(spark, str(tmp_path))
    facts_df = facts(spark, {"day": "01"}, {"day": "02"})
    with stopping_at(files, "move", move), pytest.raises(SimulatedCrash):
        table.append_once(facts_df, "token")
    for _ in range(2):
        table.append_once(facts_df, "token")
    assert count_values(table.read(), "day") == {"01": 1, "02": 1}


@pytest.mark.parametrize("partition", [(), ("..",), ("2025/../..",), ("",)])
def test_partition_folder_rejects_empty_values_and_path_traversal(
    spark, tmp_path, partition
):
    with pytest.raises(ValueError):
        fact_table(spark, str(tmp_path)).folder(partition)


def test_batch_append_is_idempotent_and_incomplete_batches_are_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    partial_writer = literal_dataframe(spark, [("b", "half")], KEY_VALUE_SCHEMA).write
    partial_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    partial_writer.parquet(str(tmp_path / "batch=1"))
    for value in ("first", "again"):
        table.append(literal_dataframe(spark, [("a", value)], KEY_VALUE_SCHEMA), 0)
    assert count_values(table.read(), "value") == {"first": 1}
    table.append(literal_dataframe(spark, [("b", "whole")], KEY_VALUE_SCHEMA), 1)
    assert count_values(table.read(), "value") == {"first": 1, "whole": 1}


def test_keyed_table_applies_upserts_and_deletes_across_merges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_every=2)
    expected = {}
    history = (
        {"a": "1", "b": "1"},
        {"a": None},
        {"c": "2"},
        {"b": None},
        {"a": "3"},
        {"c": None},
    )
    for changes in history:
        changes_df = literal_dataframe(spark, list(changes.items()), KEY_VALUE_SCHEMA)
        table.upsert(
            changes_df.withColumn("removed", changes_df.value.isNull()),
            table.next_batch(),
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert count_values(table.read(), "key", "value") == dict.fromkeys(
            expected.items(), 1
        )
    batch_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert batch_dirs == {"batch=0", "batch=4", "batch=5"}
    assert count_values(table.read(before=2), "key") == {"b": 1}


def test_merge_rewrites_only_batches_since_previous_merge(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for batch_id in range(49):
        table.upsert(
            literal_dataframe(spark, [(str(batch_id), "")], KEY_VALUE_SCHEMA), batch_id
        )
    for batch_id in (24, 48):
        merged_df = spark.read.parquet(f"{tmp_path}/batch={batch_id}")
        assert sorted(count_values(merged_df, "int(key)")) == list(
            range(batch_id - 23, batch_id + 1)
        )
    assert table.read().count() == 49 and len(table.read().inputFiles()) == 3


def test_listing_batches_avoids_per_batch_py4j_calls(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in range(500):
        drop(tmp_path, f"_complete/{batch_id}")
    client = spark.sparkContext._gateway._gateway_client
    with mock.patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_spy:
        assert table.batches() == list(range(500))
    assert sum(call.args[0].startswith("c\n") for call in send_spy.call_args_list) < 20


def test_partitions_are_queryable_after_registration_or_discovery(spark, tmp_path):
    drop(tmp_path, "feed/2025/01/04/05/a.json", line(), "not json")
    drop(tmp_path, "feed/2025/01/05/00/b.json.gz", line(user_id="u2"))
    fact_table(spark, str(tmp_path)).append(facts(spark, {"day": "04"}, {"day": "05"}))
    raw_db = workspace.generate_unique_name("raw")
    processed_db = workspace.generate_unique_name("processed")
    registrar = CatalogRegistrar(
        RawTree(spark, str(tmp_path / "feed")), str(tmp_path), raw_db, processed_db
    )

    def get_catalog_counts():
        event_counts = count_values(spark.table(f"{raw_db}.events"), "user_id")
        return event_counts, count_values(
            spark.table(f"{processed_db}.fact_clicks"), "day"
        )

    registrar.declare()
    assert get_catalog_counts() == ({}, {})
    registrar.register(Hour.parse("2025/01/04/05"))
    registrar.register(Hour.parse("2025/01/09/09"))
    assert get_catalog_counts() == ({"u1": 1, None: 1}, {"04": 1})
    for _ in range(2):
        registrar.declare()
        registrar.discover()
        assert get_catalog_counts() == ({"u1": 1, "u2": 1, None: 1}, {"04": 1, "05": 1})
    [input_file] = (
        spark.table(f"{raw_db}.events")
        .filter("day = '05' AND NOT malformed")
        .inputFiles()
    )
    assert input_file.endswith("feed/2025/01/05/00/b.json.gz")


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_export_preserves_values_and_overwrites_only_its_own_output(
    spark, tmp_path, file_format
):
    values = [
        None,
        "007",
        ' a,"b" ',
        "two\nlines",
        "ünï",
        *([""] if file_format != "csv" else []),
    ]
    (tmp_path / "notes.txt").write_text("kept")
    export_report(
        literal_dataframe(spark, [("old", "old")], KEY_VALUE_SCHEMA),
        str(tmp_path),
        "ids",
        file_format,
    )
    report_df = literal_dataframe(
        spark, [("new", value) for value in values], KEY_VALUE_SCHEMA
    )
    exported_df = export_report(report_df, str(tmp_path), "ids", file_format)
    assert count_values(exported_df, "value") == dict.fromkeys(values, 1)
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_workspace_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    assert workspace.generate_workspace_path(spark, "label").startswith(
        f"{checkpoint_dir}/"
    )
    assert (
        checkpoint_dir in workspace.materialized(spark.range(3), "ids").inputFiles()[0]
    )


def test_workspace_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_workspace_root(mock_spark)
