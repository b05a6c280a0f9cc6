"""Runs that train a model on historical events and apply it."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from trailhouse.models.forecast import forecast_hourly_volume
from trailhouse.models.outliers import flag_outlier_sessions
from trailhouse.models.propensity import predict_purchases
from trailhouse.models.recommendations import recommend_pages
from trailhouse.models.returning import predict_returns
from trailhouse.models.segments import segment_users
from trailhouse.plans import shop

# Each training cutoff leaves a week of holdout data for evaluation.
LAST_WEEK_START = datetime(2025, 9, 29, tzinfo=UTC)
RETURN_CUTOFF = datetime(2025, 9, 27, tzinfo=UTC)
FORECAST_TRAINING = (
    datetime(2025, 10, 6, tzinfo=UTC),
    datetime(2025, 10, 26, tzinfo=UTC),
)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probability one minute into each session of the last week."""
    week_end = LAST_WEEK_START + timedelta(days=7)
    return predict_purchases(shop.facts(spark, data_dir), LAST_WEEK_START, week_end)


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active user's probability of returning in the next week."""
    return predict_returns(shop.facts(spark, data_dir), RETURN_CUTOFF)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by views, clicks, purchases and return activity."""
    return segment_users(shop.facts(spark, data_dir))


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen product pages to each user."""
    return recommend_pages(shop.facts(spark, data_dir), LAST_WEEK_START)


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next week's hourly volume per allowed action to size the hourly loads."""
    actions = shop.allowed_actions(spark, data_dir)
    return forecast_hourly_volume(
        shop.read_timed_events(spark, data_dir), actions, *FORECAST_TRAINING
    )


def outlier_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's metrics, with a flag and reason for suspected bots or abuse."""
    return flag_outlier_sessions(shop.read_timed_events(spark, data_dir))
