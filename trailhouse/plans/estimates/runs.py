"""Runs that use approximations with bounded error to reduce compute cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from trailhouse.functions.events import page
from trailhouse.jobs.tables import fact_table, user_sketch_table
from trailhouse.operators import sketches
from trailhouse.plans import shop
from trailhouse.workspace import generate_workspace_path


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate 1-, 7- and 30-day active users from the sketches alone."""
    sketch_table = user_sketch_table(spark, generate_workspace_path(spark, "sketches"))
    sketch_table.replace(sketches.daily_user_sketches(shop.facts(spark, data_dir)))
    return sketches.estimate_rolling_users(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase amounts per category."""
    return sketches.amount_percentiles(shop.facts(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and pages frequent enough to cause data skew."""
    keys = {"user_id": col("user_id"), "page": page()}
    return sketches.heavy_hitters(shop.facts(spark, data_dir), keys)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of campaigns."""
    return sketches.audience_overlaps(shop.facts(spark, data_dir))


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of sessions to a fact table and count rows per session."""
    sample_table = fact_table(spark, generate_workspace_path(spark, "sample"))
    sample_table.replace(
        sketches.sample_whole_sessions(shop.facts(spark, data_dir), fraction=0.1)
    )
    return sample_table.read().groupBy("session_id").agg(count("*").alias("n_rows"))
