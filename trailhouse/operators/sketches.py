"""Approximate aggregations using bounded-size sketches, and session sampling."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from trailhouse.functions.arrival import arrival_date
from trailhouse.functions.events import amount, attribute, is_action, all_not_null
from trailhouse.schemas import ARRIVAL_DAY
from trailhouse.workspace import checkpointed

# Distinct-count sketches with 2^14 entries have a standard error of 0.8%.
_LOG_SKETCH_SIZE = 14
_MERGE_BUCKETS = 256
_SKETCHES_PER_TILE = 32


def _user_hash() -> Column:
    # Hash the ID because sketches ignore the empty string, which is a valid user ID here.
    return when(isnotnull("user_id"), xxhash64("user_id"))


def daily_user_sketches(facts: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of users per arrival day, at most 16 KB each."""
    sketch = hll_sketch_agg(_user_hash(), _LOG_SKETCH_SIZE)
    return facts.groupBy(*ARRIVAL_DAY).agg(sketch.alias("sketch"))


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches into a single-row estimate of distinct ``users``."""
    return sketches.agg(
        hll_sketch_estimate(hll_union_agg("sketch", True)).alias("users")
    )


def estimate_rolling_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users over trailing windows ending on each day that has a sketch."""
    age = col("age")
    merged = {n: hll_union_agg(when(age < n, col("sketch"))) for n in window_days}
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add(arrival_date(), age).alias("arrival_day"))
        .agg(
            bool_or(age == 0).alias("is_sketched"),
            *(
                hll_sketch_estimate(sketch).alias(f"users_{n}d")
                for n, sketch in merged.items()
            ),
        )
        .filter("is_sketched")
        .drop("is_sketched")
    )


def amount_percentiles(
    facts: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate purchase amount percentiles per category.

    Each result is an observed amount whose rank is within ``rank_error`` of the percentile.
    """
    quantiles = [percent / 100 for percent in percentiles]
    return (
        facts.filter(is_action("purchase"))
        .select(attribute("category").alias("category"), amount().alias("amount"))
        .filter(all_not_null("amount"))
        .groupBy("category")
        .agg(
            count("*").alias("n_amounts"),
            percentile_approx("amount", quantiles, math.ceil(1 / rank_error)).alias(
                "values"
            ),
        )
        .select(
            "category",
            "n_amounts",
            *(
                col("values")[i].alias(f"p{percent}")
                for i, percent in enumerate(percentiles)
            ),
        )
    )


def heavy_hitters(
    df: DataFrame, keys: Mapping[str, Column], min_share: float = 0.002
) -> DataFrame:
    """Find the non-null values of each key that account for at least ``min_share`` of the rows.

    There are no false negatives, no value below half that threshold is returned, and the error of
    each ``estimate`` is under a quarter of it. Frequent-item sketches are built in one scan and
    merged in two stages so that no single task has to merge a sketch from every partition.
    """
    max_items_tracked = math.ceil(20 / min_share)
    key_values = df.select(*(value.alias(name) for name, value in keys.items()))
    partial_sketches = (
        key_values.unpivot([], list(keys), "key_name", "key_value")
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("key_name", "lane")
        .agg(
            count("*").alias("n_rows"),
            expr(f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS sketch"),
        )
    )
    merged = partial_sketches.groupBy("key_name").agg(
        F.sum("n_rows").alias("n_rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    candidates = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
    return (
        merged.selectExpr(
            "key_name", "n_rows", f"{candidates} AS (key_value, estimate)"
        )
        .filter(
            all_not_null("key_value")
            & (col("estimate") >= 0.75 * min_share * col("n_rows"))
        )
        .drop("n_rows")
    )


def audience_overlaps(facts: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of campaigns.

    Facts are reduced to one theta sketch per campaign, which avoids a self-join on users. The
    campaign matrix is computed in tiles that each compare a few dozen sketches.
    """
    audiences = checkpointed(
        facts.select(attribute("campaign").alias("campaign"), "user_id")
        .filter(all_not_null("campaign", "user_id"))
        .groupBy("campaign")
        .agg(theta_sketch_agg(_user_hash(), _LOG_SKETCH_SIZE).alias("sketch"))
    )
    n_bands = audiences.count() // _SKETCHES_PER_TILE + 1
    replicated = audiences.select(
        pmod(F.hash("campaign"), lit(n_bands)),
        explode(sequence(lit(0), lit(n_bands - 1))),
        "campaign",
        "sketch",
    )
    left = replicated.toDF("band_a", "band_b", "campaign_a", "a")
    right = replicated.toDF("band_b", "band_a", "campaign_b", "b")
    n_union = theta_sketch_estimate(theta_union("a", "b", _LOG_SKETCH_SIZE))
    n_overlap = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        left.join(right.hint("merge"), ["band_a", "band_b"])
        .filter("campaign_a < campaign_b")
        .select(
            "campaign_a",
            "campaign_b",
            n_union.alias("n_either"),
            n_overlap.alias("n_both"),
        )
        .withColumn("n_both", least("n_both", "n_either"))
    )


def sample_whole_sessions(
    facts: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of the sessions by session ID hash, keeping all of their rows.

    Sampling needs no shuffle and is deterministic: a sampled session stays in as days are added.
    """
    normalized_hash = shiftrightunsigned(xxhash64("session_id", lit(seed)), 11) / 2**53
    return facts.filter(all_not_null("session_id") & (normalized_hash < fraction))
