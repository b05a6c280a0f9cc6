"""Purchase alert transformations shared by batch and streaming jobs.

Alerts are built from raw lines, independently of data quality checks: a purchase with no user or an
unparseable timestamp should still raise an alert. Timestamps and amounts pass through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    struct,
    substr,
    to_json,
    when,
)

from trailhouse.functions.events import amount, amount_text, is_action, all_not_null
from trailhouse.functions.records import may_contain, record_field
from trailhouse.operators.membership import possibly_among
from trailhouse.operators.parsing import parse_lines, with_event_ts
from trailhouse.operators.skew import HotKeys

ALERT_FIELDS = ("user_id", "session_id", "event_time", "amount", "page_url")


def parse_purchases(lines: DataFrame) -> DataFrame:
    """Parse purchase events from raw lines, filtering out most other lines before parsing."""
    candidates = lines.filter(may_contain(col("line"), "purchase"))
    return parse_lines(candidates).filter(is_action("purchase"))


def to_alerts(purchases: DataFrame, *source_cols: str) -> DataFrame:
    """Return one alert per purchase: ``source_cols``, ``ALERT_FIELDS`` and the ``raw`` line."""
    return purchases.select(*source_cols, *alert_columns())


def alert_columns() -> list[Column]:
    derived = {"amount": amount_text("attributes"), "raw": col("line")}
    return [derived.get(name, col(name)).alias(name) for name in (*ALERT_FIELDS, "raw")]


def strict_failure_reason() -> Column:
    """Return a line's strict validation error: ``malformed``, ``bad_attributes``, or null.

    ``attributes`` is optional for a purchase, but must be a JSON object when present.
    """
    has_invalid_attributes = (
        isnull("attributes") & record_field("attributes").isNotNull()
    )
    return when(col("malformed"), "malformed").when(
        is_action("purchase") & has_invalid_attributes, "bad_attributes"
    )


def alert_message() -> Column:
    """Serialize an alert as JSON, with explicit nulls and the source record nested verbatim."""
    fields_json = to_json(struct(*ALERT_FIELDS), {"ignoreNullFields": "false"})
    return concat(lit('{"raw":'), "raw", lit(","), substr(fields_json, lit(2)))


def build_user_lookups(daily_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the lookup tables for ``enrich_with_user_history``, keyed by user and by (user, IP)."""
    known_users = daily_users.filter(all_not_null("user_id"))
    users = known_users.groupBy("user_id").agg(F.min("first_seen").alias("first_seen"))
    return (
        users,
        known_users.filter(all_not_null("ip")).select("user_id", "ip").distinct(),
    )


def extract_purchases(events: DataFrame) -> DataFrame:
    """Select purchases from raw events and parse their timestamps and amounts."""
    return with_event_ts(events.filter(is_action("purchase"))).select(
        "user_id",
        "session_id",
        "ip",
        col("event_ts").alias("event_time"),
        amount("attributes").alias("amount"),
    )


def enrich_with_user_history(
    purchases: DataFrame, users: DataFrame, user_ips: DataFrame
) -> DataFrame:
    """Add the ``known_user`` and ``known_ip`` flags and the user's ``first_seen`` to purchases.

    Both lookup tables are pre-filtered on the purchases' user IDs to reduce the shuffle.
    """
    users, user_ips = (
        possibly_among(df, purchases, ["user_id"]) for df in (users, user_ips)
    )
    hot_keys = HotKeys.find(purchases, ["user_id"])
    matched = lit(True)
    alerts = hot_keys.join(purchases, users.withColumn("known_user", matched), "left")
    alerts = hot_keys.join(
        alerts, user_ips.withColumn("known_ip", matched), "left", also_on=["ip"]
    )
    return alerts.select(
        *purchases.columns, "known_user", "known_ip", "first_seen"
    ).fillna(False)
