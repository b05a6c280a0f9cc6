"""Predict purchase propensity from a session's early activity."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    when,
)

from trailhouse.functions.events import (
    attribute,
    count_action,
    is_action,
    page,
    all_not_null,
)
from trailhouse.functions.times import seconds_between
from trailhouse.models.logistic import fit_probability
from trailhouse.operators.ordered import KeyWindows, apply_per_key
from trailhouse.operators.skew import lookup_join
from trailhouse.workspace import materialized

_FEATURE_ACTIONS = (
    "view",
    "click",
    "search",
    "add_to_cart",
    "checkout",
    "signup",
    "error",
)

# Smoothing prior: shrinks a campaign toward the average until it has about this many purchases.
_PRIOR_PURCHASES = 10


def predict_purchases(
    facts: DataFrame,
    train_until: datetime,
    score_until: datetime,
    observation_window: timedelta = timedelta(minutes=1),
    product_marker: str = "/p/",
) -> DataFrame:
    """Train on sessions starting before ``train_until`` and score later ones up to ``score_until``.

    Features use only each session's initial ``observation_window``; sessions with a purchase in that
    window are excluded. Returns ``session_id``, the ``purchased`` label and its ``probability``.
    """
    events = facts.filter(all_not_null("session_id", "event_time")).select(
        "session_id",
        "event_time",
        "action",
        page().contains(product_marker).alias("on_product"),
        attribute("campaign").alias("campaign"),
    )
    is_early = col("event_time") <= col("started") + observation_window
    features = _early_session_features(is_early)

    def aggregate_sessions(df: DataFrame, windows: KeyWindows) -> DataFrame:
        return (
            windows.with_total(df, "started", col("event_time"), F.min)
            .filter((col("started") < score_until) & (is_early | is_action("purchase")))
            .groupBy("session_id", "started")
            .agg(
                (count_action("purchase") > 0).alias("purchased"),
                count_if(is_action("purchase") & is_early).alias("n_early_purchases"),
                coalesce(F.min(when(is_early, col("campaign"))), lit("")).alias(
                    "campaign"
                ),
                *(log1p(value).alias(name) for name, value in features.items()),
            )
            .filter("n_early_purchases = 0")
        )

    sessions = materialized(
        apply_per_key(events, ["session_id"], aggregate_sessions), "sessions"
    )
    is_training = col("started") < train_until
    lifts = materialized(
        _compute_campaign_lifts(sessions.filter(is_training)), "campaigns"
    )
    sessions = lookup_join(sessions, lifts, ["campaign"], "left").fillna({"lift": 0.0})
    probability = fit_probability(
        sessions.filter(is_training), [*features, "lift"], "purchased"
    )
    scoring_df = sessions.filter(~is_training)
    return scoring_df.select(
        "session_id", "purchased", probability.alias("probability")
    )


def _early_session_features(is_early: Column) -> dict[str, Column]:
    conditions = {action: is_action(action) for action in _FEATURE_ACTIONS}
    conditions["on_product"] = col("on_product")
    return {
        **{
            f"n_{name}": count_if(is_early & condition)
            for name, condition in conditions.items()
        },
        "active_seconds": F.max(
            when(is_early, seconds_between("started", "event_time"))
        ),
    }


def _compute_campaign_lifts(train_df: DataFrame) -> DataFrame:
    """Return each campaign's smoothed log lift over the average conversion rate."""
    base_rate = train_df.agg(avg(col("purchased").cast("int"))).first()[0] or 0.0
    observed = count_if("purchased")
    expected = count("*") * base_rate
    lift = log((observed + _PRIOR_PURCHASES) / (expected + _PRIOR_PURCHASES))
    return train_df.groupBy("campaign").agg(lift.alias("lift"))
