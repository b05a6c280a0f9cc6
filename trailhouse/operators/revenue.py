"""Revenue totals, campaign attribution, RFM scoring and cart abandonment.

Resent purchases are deduplicated. Purchases with different amounts count separately, even if they
share a ``click_id``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    grouping_id,
    isnull,
    lit,
    to_date,
    unix_micros,
    when,
)

from trailhouse.functions.events import (
    amount,
    attribute,
    is_action,
    all_not_null,
    total_amount,
)
from trailhouse.operators.ordered import as_of_join
from trailhouse.operators.ranking import value_at, with_rank_ranges
from trailhouse.workspace import checkpointed


def get_valid_purchases(facts: DataFrame) -> DataFrame:
    """Return deduplicated purchases that have a user and an event time, with their ``amount``."""
    df = facts.filter(is_action("purchase") & all_not_null("user_id", "event_time"))
    return df.select(
        "click_id", "user_id", "event_time", amount().alias("amount")
    ).distinct()


def revenue_by_day_and_category(facts: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers and revenue by day and category, with subtotals and a total."""
    purchases = (
        facts.filter(is_action("purchase"))
        .withColumns({"category": attribute("category"), "amount": amount()})
        .select("click_id", "user_id", "event_time", "category", "amount")
        .distinct()
        .withColumn("event_day", to_date("event_time"))
    )
    grain = lit(["day_category", "day", "category", "total"])[grouping_id().cast("int")]
    totals = purchases.cube("event_day", "category").agg(
        grain.alias("grain"),
        count("*").alias("n_purchases"),
        count("amount").alias("n_priced"),
        count_distinct("user_id").alias("n_buyers"),
        total_amount("amount").alias("revenue"),
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def attribute_to_campaigns(
    facts: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each purchase to its user's first- and last-touch campaigns within ``lookback``.

    Uses two as-of joins to avoid a per-user cross product of purchases and touchpoints.
    """
    purchases = checkpointed(get_valid_purchases(facts))
    touchpoints = checkpointed(
        facts.select(
            "user_id", "event_time", attribute("campaign").alias("campaign")
        ).filter(all_not_null("user_id", "event_time", "campaign"))
    )
    with_last = checkpointed(
        as_of_join(purchases, touchpoints, ["user_id"], "event_time", "last")
    )
    # The first touchpoint in a purchase's lookback window is the next one to expire.
    expiries = touchpoints.withColumn("event_time", col("event_time") + lookback)
    attributed = as_of_join(
        with_last, expiries, ["user_id"], "event_time", "first", forward=True
    )
    in_lookback = col("last.event_time") >= col("event_time") - lookback
    return attributed.select(
        *purchases.columns,
        when(in_lookback, col("first.campaign")).alias("first_campaign"),
        when(in_lookback, col("last.campaign")).alias("last_campaign"),
        when(in_lookback, col("last.event_time")).alias("last_touch_time"),
    )


def score_buyers(facts: DataFrame, n_bins: int = 5) -> DataFrame:
    """Compute quantile-based recency, frequency and monetary (RFM) scores for each buyer.

    Scores start at 1 and increase by one above each of ``n_bins - 1`` exact quantiles. Only those
    thresholds are collected, which avoids ranking individual buyers.
    """
    buyers = checkpointed(
        get_valid_purchases(facts)
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_purchase"),
            count("*").alias("n_purchases"),
            total_amount("amount").alias("revenue"),
        )
    )
    measures = {
        "recency_score": unix_micros("last_purchase"),
        "frequency_score": col("n_purchases"),
        "revenue_score": col("revenue"),
    }
    histogram = checkpointed(
        buyers.withColumns(measures)
        .unpivot([], list(measures), "score", "value")
        .groupBy("score", "value")
        .agg(count("*").alias("n"))
    )
    ranks = [ceil(col("n_total") * i / n_bins) for i in range(1, n_bins)]
    thresholds = dict(
        with_rank_ranges(histogram, ["score"], "value")
        .groupBy("score")
        .agg(array(*(value_at("value", rank) for rank in ranks)))
        .collect()
    )
    return buyers.withColumns(
        {
            score: sum(
                ((value > cutoff).cast("int") for cutoff in thresholds.get(score, ())),
                lit(1),
            )
            for score, value in measures.items()
        }
    )


def find_abandoned_carts(
    facts: DataFrame, as_of: datetime, timeout: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find carts whose user made no purchase within ``timeout``, with their next purchase time.

    Events after ``as_of`` are ignored. Carts last updated less than ``timeout`` before ``as_of``
    are still open and are excluded.
    """
    events = facts.filter(all_not_null("user_id") & (col("event_time") <= as_of))
    carts = checkpointed(
        events.filter(is_action("add_to_cart") & all_not_null("session_id"))
        .groupBy("user_id", "session_id")
        .agg(
            F.max("event_time").alias("event_time"),
            count_distinct("click_id").alias("n_adds"),
        )
        .filter(col("event_time") <= as_of - timeout)
    )
    purchases = checkpointed(
        events.filter(is_action("purchase")).select("user_id", "event_time")
    )
    joined = as_of_join(
        carts, purchases, ["user_id"], "event_time", "next", forward=True
    )
    return joined.selectExpr(
        "user_id",
        "session_id",
        "event_time AS last_added",
        "n_adds",
        "next.event_time AS next_purchase",
    ).filter(
        isnull("next_purchase") | (col("next_purchase") > col("last_added") + timeout)
    )
