"""Predict retention for recently active users."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    lit,
    log1p,
    size,
    when,
)

from trailhouse.functions.events import is_action, all_not_null
from trailhouse.functions.times import seconds_between
from trailhouse.models.logistic import fit_probability
from trailhouse.workspace import checkpointed

_SECONDS_PER_DAY = 86_400


def predict_returns(
    facts: DataFrame,
    cutoff: datetime,
    lookback: timedelta = timedelta(days=21),
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """Predict whether users active in the ``lookback`` before ``cutoff`` return within ``horizon``.

    The model is trained on a snapshot from one horizon earlier, so all training labels are known by
    the cutoff. Returns ``user_id``, the ``returned`` label and the predicted ``probability``.
    Events at or after the cutoff never leak into the prediction.
    """
    event_time = col("event_time")
    as_of = col("asked_at")
    is_past = event_time < as_of
    days_ago = when(is_past, seconds_between(event_time, as_of) / _SECONDS_PER_DAY)
    features = {
        "n_events": count_if(is_past),
        "n_recent_events": count_if(is_past & (event_time >= as_of - horizon)),
        "n_purchases": count_if(is_past & is_action("purchase")),
        "n_active_days": size(collect_set(floor(days_ago))),
        "days_since_last": F.min(days_ago),
        "days_since_first": F.max(days_ago),
    }
    users = checkpointed(
        facts.filter(
            all_not_null("user_id")
            & event_time.between(cutoff - horizon - lookback, cutoff + horizon)
        )
        .withColumn("asked_at", explode(lit([cutoff - horizon, cutoff])))
        .filter((event_time >= as_of - lookback) & (event_time < as_of + horizon))
        .groupBy("user_id", "asked_at")
        .agg(
            bool_or(~is_past).alias("returned"),
            *(log1p(value).alias(name) for name, value in features.items()),
        )
        .filter("n_events > 0")
    )
    probability = fit_probability(
        users.filter(as_of < cutoff), list(features), "returned"
    )
    scoring_df = users.filter(as_of == cutoff)
    return scoring_df.select("user_id", "returned", probability.alias("probability"))
