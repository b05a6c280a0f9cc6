"""Test that approximate aggregates stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tests.comparing import connect
from tests.samples import count_values, records
from trailhouse.operators import sketches
from trailhouse.plans import shop
from trailhouse.plans.estimates import runs


def is_within_tolerance(estimate, exact, scale):
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_active_users(spark, data_dir):
    query = """SELECT make_date(year::INT, month::INT, day::INT), list(DISTINCT user_id)
               FROM stored_facts GROUP BY ALL"""
    users_by_day = dict(connect(data_dir).sql(query).fetchall())
    estimates = records(runs.approx_active_users(spark, data_dir))
    assert sorted(row["arrival_day"] for row in estimates) == sorted(users_by_day)
    for row in estimates:
        for window_days in (1, 7, 30):
            days = [
                day
                for day in users_by_day
                if 0 <= (row["arrival_day"] - day).days < window_days
            ]
            exact = len({user for day in days for user in users_by_day[day]} - {None})
            assert is_within_tolerance(row[f"users_{window_days}d"], exact, exact)


def test_amount_percentiles(spark, data_dir):
    query = r"""SELECT attrs['category'], list_sort(list(attrs['amount']::DECIMAL(12, 2)))
                FROM stored_facts
                WHERE action = 'purchase'
                  AND regexp_full_match(attrs['amount'], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                GROUP BY ALL"""
    amounts_by_category = dict(connect(data_dir).sql(query).fetchall())
    for row in records(runs.approx_amount_quantiles(spark, data_dir)):
        amounts = amounts_by_category.pop(row["category"])
        assert row["n_amounts"] == len(amounts)
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}"]
            tolerance = 1 + 0.005 * len(amounts)
            first = bisect_left(amounts, value) + 1
            last = bisect_right(amounts, value)
            assert (
                first <= last
                and first - tolerance
                <= percentile / 100 * len(amounts)
                <= last + tolerance
            )
    assert not amounts_by_category


def test_heavy_hitters(spark, data_dir):
    query = """SELECT ('user_id', user_id), count(*) FROM stored_facts GROUP BY ALL
               UNION ALL
               SELECT ('page', regexp_extract(page_url, '^[^?#]*')), count(*)
               FROM stored_facts GROUP BY ALL"""
    counts = dict(connect(data_dir).sql(query).fetchall())
    n_rows = sum(counts.values()) / 2
    estimates = {
        row[:2]: row[2] for row in runs.approx_heavy_hitters(spark, data_dir).collect()
    }
    heavy_keys = {
        key for key, n in counts.items() if n >= 0.002 * n_rows and key[1] is not None
    }
    assert heavy_keys <= set(estimates)
    for key, estimate in estimates.items():
        assert key[1] is not None
        assert abs(estimate - counts[key]) <= 0.001 * n_rows <= counts[key]


def test_audience_overlaps(spark, data_dir):
    query = """SELECT attrs['campaign'] AS campaign, list(user_id) FROM stored_facts
               WHERE campaign IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""
    audiences = {
        name: set(users) for name, users in connect(data_dir).sql(query).fetchall()
    }
    overlaps = runs.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in overlaps) == list(
        combinations(sorted(audiences), 2)
    )
    for a, b, n_either, n_both in overlaps:
        union_size = len(audiences[a] | audiences[b])
        assert is_within_tolerance(n_either, union_size, union_size)
        assert is_within_tolerance(n_both, len(audiences[a] & audiences[b]), union_size)


def test_sample_contains_ten_percent_of_sessions_with_all_their_events(spark, data_dir):
    facts_df = shop.facts(spark, data_dir)
    session_sizes = count_values(
        facts_df.filter("session_id IS NOT NULL"), "session_id"
    )
    sample = dict(runs.sample_sessions(spark, data_dir).collect())
    assert sample == {session: session_sizes[session] for session in sample}
    assert abs(len(sample) - len(session_sizes) / 10) <= 1 + 1.5 * math.sqrt(
        len(session_sizes)
    )
    october_df = facts_df.filter("month = '10'")
    october_sample = count_values(
        sketches.sample_whole_sessions(october_df), "session_id"
    )
    assert set(october_sample) == set(sample) & set(
        count_values(october_df, "session_id")
    )


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    events_df = spark.range(900_000).selectExpr(
        "if(id % 450 = 0, 'heavy', string(id % 600000)) AS user_id",
        "map('campaign', if(id < 450000, 'a', 'b')) AS attrs",
        "'2025' AS year",
        "'01' AS month",
        "if(id < 450000, '01', '02') AS day",
    )
    n_users = (
        sketches.estimate_users(sketches.daily_user_sketches(events_df)).first().users
    )
    assert n_users == pytest.approx(600_000, rel=0.03)
    [overlap] = sketches.audience_overlaps(events_df).collect()
    assert overlap[2:] == pytest.approx((600_000, 300_000), abs=18_000)
    [heavy_hitter] = sketches.heavy_hitters(
        events_df, {"user": col("user_id")}
    ).collect()
    assert heavy_hitter.key_value == "heavy" and heavy_hitter.estimate == pytest.approx(
        2000, abs=450
    )


def test_audience_overlaps_emit_each_campaign_pair_once(spark):
    touches_df = spark.range(100).selectExpr(
        "'u' AS user_id", "map('campaign', string(id)) AS attrs"
    )
    pairs = count_values(
        sketches.audience_overlaps(touches_df), "campaign_a", "campaign_b"
    )
    assert pairs == dict.fromkeys(combinations(sorted(map(str, range(100))), 2), 1)
