"""Runs for catalog registration, storage layout and table maintenance."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    format_string,
    lit,
    md5,
    struct,
    substring_index,
    to_date,
)

from trailhouse.functions.arrival import arrival_date, arrived_before
from trailhouse.functions.events import attribute_count, clicks_and_purchases
from trailhouse.jobs import user_repair
from trailhouse.jobs.compaction import compact_and_count
from trailhouse.jobs.daily_summary import DailySummary
from trailhouse.jobs.footprint import compute_daily_storage_usage
from trailhouse.jobs.hot_tables import (
    HOT_DAYS,
    HotTables,
    write_bucketed_facts,
    bucket_id_from_file_name,
)
from trailhouse.jobs.registration import CatalogRegistrar
from trailhouse.jobs.star_load import StarLoader
from trailhouse.jobs.tables import fact_table, user_table
from trailhouse.jobs.tiering import FactTiers
from trailhouse.operators.calendars import arrival_days
from trailhouse.periods import Day, days_ending
from trailhouse.plans import shop
from trailhouse.schemas import ARRIVAL_DAY, ATTRIBUTES
from trailhouse.session import parallelism
from trailhouse.sources import catalog
from trailhouse.sources.inputs import input_path
from trailhouse.workspace import (
    materialized,
    generate_workspace_path,
    generate_unique_name,
)

_FIRST_HOT_DAY = days_ending(shop.AS_OF_DAY, HOT_DAYS)[0]
_REFRESH_DAYS = ("2025-10-01", "2025-10-04", "2025-10-05", "2025-10-05")


def register_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register raw and processed tables, add new partitions, and count rows per partition."""
    root = generate_workspace_path(spark, "catalog")
    raw_db = generate_unique_name("raw")
    processed_db = generate_unique_name("processed")
    registrar = CatalogRegistrar(shop.raw_tree(spark, root), root, raw_db, processed_db)

    def write_partitions(day_filter: Column) -> None:
        shop.land_raw_lines(shop.lines(spark, data_dir).filter(day_filter), root)
        fact_table(spark, root).append(shop.facts(spark, data_dir).filter(day_filter))
        user_table(spark, root).append(
            shop.read_daily_users(spark, data_dir).filter(day_filter)
        )

    write_partitions(arrived_before(shop.AS_OF_DAY))
    registrar.declare()
    registrar.discover()
    write_partitions(~arrived_before(shop.AS_OF_DAY))
    registrar.register(shop.AS_OF_DAY.first_hour)
    registrar.discover()

    def count_partition_rows(database: str, name: str, hour: Column) -> DataFrame:
        group_cols = (
            lit(name).alias("table_name"),
            *ARRIVAL_DAY,
            hour.cast("string").alias("hour"),
        )
        return (
            spark.table(f"{database}.{name}")
            .groupBy(*group_cols)
            .agg(count("*").alias("n_rows"))
        )

    return (
        count_partition_rows(raw_db, "events", col("hour"))
        .union(count_partition_rows(processed_db, "fact_clicks", lit(None)))
        .union(count_partition_rows(processed_db, "dim_users", lit(None)))
    )


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table as many small files, compact it, and return per-day statistics."""
    table = fact_table(spark, generate_workspace_path(spark, "compaction"))
    n_partitions = max(8, parallelism(spark))
    partition_key = F.hash("_metadata.file_path", "_metadata.row_index")
    repartitioned = shop.facts(spark, data_dir).repartition(n_partitions, partition_key)
    repartitioned.write.partitionBy(*ARRIVAL_DAY).parquet(table.path)
    file_counts = compact_and_count(table)
    return (
        table.read()
        .groupBy(*ARRIVAL_DAY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("click_id").alias("n_click_ids"),
            F.sum(coalesce(attribute_count(), lit(0))).alias("n_attr_entries"),
        )
        .join(file_counts, list(ARRIVAL_DAY))
    )


def _create_hot_tables(
    spark: SparkSession, n_buckets: int = shop.HOT_BUCKETS
) -> HotTables:
    return HotTables(
        spark,
        shop.create_run_database(spark, generate_workspace_path(spark, "hot"), "hot"),
        n_buckets,
    )


def hot_fact_load(
    spark: SparkSession, data_dir: str, n_buckets: int = shop.HOT_BUCKETS
) -> DataFrame:
    """Load the last 30 arrival days into the width-limited hot table twice and return its rows."""
    facts = shop.facts(spark, data_dir)
    hot_tables = _create_hot_tables(spark, n_buckets)
    for _ in range(2):
        hot_tables.load_facts(facts, _FIRST_HOT_DAY, shop.AS_OF_DAY)
    hot_facts = _with_attribute_map(hot_tables.facts.read())
    return shop.flatten_facts(hot_facts, attribute_count().alias("n_attrs"))


def hot_table_rollover(
    spark: SparkSession, data_dir: str, n_buckets: int = shop.HOT_BUCKETS
) -> DataFrame:
    """Run four hot fact table refreshes and count rows per day before and after each one."""
    facts = shop.facts(spark, data_dir)
    hot_tables = _create_hot_tables(spark, n_buckets)

    def snapshot_daily_counts() -> DataFrame:
        by_day = _with_attribute_map(hot_tables.facts.read()).groupBy(
            arrival_date().alias("arrival_day")
        )
        counts = by_day.agg(
            count("*").alias("rows_after"),
            count_distinct("user_id").alias("n_users"),
            F.sum(attribute_count()).alias("n_attr_entries"),
        )
        return materialized(counts, "census")

    hot_tables.facts.create()
    counts_after = snapshot_daily_counts()
    reports = []
    for refresh_no, day in enumerate(_REFRESH_DAYS, start=1):
        counts_before = counts_after.selectExpr(
            "arrival_day", "rows_after AS rows_before"
        )
        hot_tables.roll_facts(facts, Day.parse(day))
        counts_after = snapshot_daily_counts()
        comparison = counts_before.join(counts_after, "arrival_day", "full")
        reports.append(comparison.select(lit(refresh_no).alias("refresh_no"), "*"))
    return reduce(DataFrame.union, reports).fillna(0)


def _with_attribute_map(hot_facts: DataFrame) -> DataFrame:
    return hot_facts.withColumn("attrs", col("attrs").cast(ATTRIBUTES))


def hot_user_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per user into the width-limited hot user table and return its rows."""
    hot_tables = _create_hot_tables(spark)
    hot_tables.load_users(shop.read_daily_users(spark, data_dir))
    return hot_tables.users.read()


def hot_user_engagement(
    spark: SparkSession, data_dir: str, n_buckets: int = shop.HOT_BUCKETS
) -> DataFrame:
    """Load both hot tables and serve the seven-day engagement report from them alone."""
    hot_tables = _create_hot_tables(spark, n_buckets)
    hot_tables.roll_facts(shop.facts(spark, data_dir), shop.AS_OF_DAY)
    hot_tables.load_users(shop.read_daily_users(spark, data_dir))
    return hot_tables.engagement(shop.AS_OF)


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and load the producers' files, then compare daily JSON and Parquet storage usage."""
    root = generate_workspace_path(spark, "footprint")
    # Preserve each file's directory and codec, but use a file name that Spark's readers accept.
    directory = substring_index("object_key", "/", 5)
    codec = substring_index("object_key", ".", -1)
    key = format_string("%s/%s.%s", directory, md5("object_key"), codec)
    shop.object_store(spark, root).put(
        shop.lines(spark, data_dir).withColumn("object_key", key)
    )
    loader = StarLoader(shop.raw_tree(spark, root), root)
    loader.load(loader.tree.hours())
    return compute_daily_storage_usage(
        loader.tree, {"fact_clicks": loader.facts, "dim_users": loader.users}
    )


def repair_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the daily user table from the facts and return each row's outcome."""
    table = user_table(spark, generate_workspace_path(spark, "repair"))
    table.append(shop.read_daily_users(spark, data_dir))
    changes = user_repair.repair_users(table, shop.facts(spark, data_dir))
    return user_repair.with_repair_outcomes(table.read(), changes)


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all facts to 32 buckets by user and report each user's actual bucket assignment."""
    database = shop.create_run_database(
        spark, generate_workspace_path(spark, "clustered"), "clustered"
    )
    table = write_bucketed_facts(
        shop.facts(spark, data_dir), f"{database}.facts_by_user", buckets=32
    )
    # Wrap user_id in a struct. Grouping by it directly would make Spark rely on the bucketing being
    # verified here and read each bucket, including the most skewed one, in a single task.
    bucketed_facts = table.read().select(
        struct("user_id").alias("user"),
        bucket_id_from_file_name().alias("bucket"),
        "event_time",
    )
    user_stats = bucketed_facts.groupBy("user").agg(
        F.min("bucket").alias("bucket"),
        count_distinct("bucket").alias("n_buckets"),
        count("*").alias("n_rows"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return user_stats.selectExpr("user.user_id", "* EXCEPT (user)")


def hot_cold_tiering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the hot tier, advance it by a day, and aggregate both tiers via the unified view."""
    schema = shop.facts(spark, data_dir).schema
    database = shop.create_run_database(
        spark, generate_workspace_path(spark, "tiers"), "tiers"
    )
    lake_table = f"{database}.lake_facts"
    catalog.create_external_table(
        spark, lake_table, input_path(data_dir, "stored_facts"), schema
    )
    tiers = FactTiers(spark, lake_table, database, timedelta(days=HOT_DAYS))
    tiers.fill(shop.AS_OF - timedelta(days=1))
    tiers.advance(shop.AS_OF)
    grouped = tiers.read().groupBy("tier", to_date("event_time").alias("event_day"))
    return grouped.agg(count("*").alias("n_rows"), *clicks_and_purchases())


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary by event day, refresh it incrementally as days arrive, and return it."""
    facts = shop.facts(spark, data_dir)
    days = arrival_days(facts)
    earlier_days = [day for day in days if day < shop.REPORT_DAY]
    later_days = [day for day in days if day > shop.REPORT_DAY]
    summary = DailySummary(spark, generate_workspace_path(spark, "summary"))
    for batch_days in (earlier_days, [shop.REPORT_DAY], later_days, [shop.REPORT_DAY]):
        summary.refresh(facts, batch_days)
    return summary.table.read()
