"""Runs that analyse purchases and revenue."""

from pyspark.sql import DataFrame, SparkSession

from trailhouse.operators import outcomes, revenue
from trailhouse.plans import shop


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases, buyers and revenue by day and category, with subtotals and grand total."""
    return revenue.revenue_by_day_and_category(shop.facts(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its first- and last-touch campaigns with a seven-day lookback."""
    return revenue.attribute_to_campaigns(shop.facts(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, bounces, conversion and revenue by acquisition campaign and referrer."""
    return outcomes.campaign_outcomes(shop.facts(spark, data_dir))


def buyer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return revenue.score_buyers(shop.facts(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carts with no purchase within a day, and report whether the user purchased later."""
    return revenue.find_abandoned_carts(shop.facts(spark, data_dir), shop.AS_OF)
