"""Test the models for row coverage, quality on held-out data and temporal leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from tests.comparing import assert_same_rows, connect
from tests.samples import count_values, events, facts, utc
from trailhouse.models import recommendations
from trailhouse.models.forecast import forecast_hourly_volume
from trailhouse.models.outliers import flag_outlier_sessions
from trailhouse.models.propensity import predict_purchases
from trailhouse.models.recommendations import recommend_pages
from trailhouse.models.returning import predict_returns
from trailhouse.models.segments import segment_users
from trailhouse.operators.parsing import with_event_ts
from trailhouse.plans import shop
from trailhouse.plans.predictions import runs


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def collect_probabilities(df):
    return dict(df.select(df.columns[0], "probability").collect())


def test_purchase_propensity_scores_all_sessions_without_early_purchase(
    spark, data_dir
):
    result_df = runs.purchase_propensity(spark, data_dir)
    expected = connect(data_dir).sql(
        """SELECT session_id, bought IS NOT NULL AS purchased
           FROM (SELECT session_id, min(event_time) AS started,
                        min(event_time) FILTER (action = 'purchase') AS bought
                 FROM stored_facts WHERE session_id IS NOT NULL GROUP BY ALL)
           WHERE started::DATE BETWEEN '2025-09-29' AND '2025-10-05'
             AND (bought IS NULL OR bought > started + INTERVAL 60 SECONDS)"""
    )
    assert_same_rows(result_df.drop("probability"), expected.to_arrow_table())
    assert all(
        0 <= probability <= 1
        for probability in collect_probabilities(result_df).values()
    )


def test_purchase_propensity_meets_auc_threshold_and_is_calibrated(spark, large):
    scored_pdf = runs.purchase_propensity(spark, large).toPandas()
    assert area_under_roc(scored_pdf.purchased, scored_pdf.probability) >= 0.65
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.purchased.mean(), abs=0.04
    )


def test_purchase_propensity_ignores_events_after_first_minute(spark, typical):
    facts_df = shop.facts(spark, typical)
    week_start = runs.LAST_WEEK_START
    started_at = F.min("event_time").over(Window.partitionBy("session_id"))
    is_known = (started_at < week_start) | (
        col("event_time") <= started_at + timedelta(minutes=1)
    )
    known_df = facts_df.withColumn("is_known", is_known).where("is_known")
    leak_free_df = predict_purchases(
        known_df, week_start, week_start + timedelta(days=7)
    )
    assert collect_probabilities(leak_free_df) == pytest.approx(
        collect_probabilities(runs.purchase_propensity(spark, typical))
    )


def test_return_model_scores_all_recent_users(spark, data_dir):
    result_df = runs.user_return_model(spark, data_dir)
    expected = connect(data_dir).sql("""SELECT user_id,
                  bool_or(event_time::DATE BETWEEN '2025-09-27' AND '2025-10-03') AS returned
           FROM stored_facts WHERE user_id IS NOT NULL GROUP BY ALL
           HAVING bool_or(event_time::DATE BETWEEN '2025-09-06' AND '2025-09-26')""")
    assert_same_rows(result_df.drop("probability"), expected.to_arrow_table())
    assert all(
        0 <= probability <= 1
        for probability in collect_probabilities(result_df).values()
    )


def test_return_model_meets_auc_threshold_without_leakage(spark, large):
    result_df = runs.user_return_model(spark, large)
    scored_pdf = result_df.toPandas()
    assert area_under_roc(scored_pdf.returned, scored_pdf.probability) >= 0.70
    pre_cutoff_df = shop.facts(spark, large).where(
        col("event_time") < runs.RETURN_CUTOFF
    )
    leak_free_df = predict_returns(pre_cutoff_df, runs.RETURN_CUTOFF)
    assert collect_probabilities(leak_free_df) == pytest.approx(
        collect_probabilities(result_df)
    )


def test_every_user_gets_one_of_five_segments(spark, data_dir):
    result_df = runs.user_segments(spark, data_dir)
    expected = connect(data_dir).sql("""SELECT user_id,
                  count(*) FILTER (action = 'view') AS n_views,
                  count(*) FILTER (action = 'click') AS n_clicks,
                  count(*) FILTER (action = 'purchase') AS n_purchases,
                  count(DISTINCT session_id) AS n_sessions
           FROM stored_facts WHERE user_id IS NOT NULL GROUP BY ALL""")
    assert_same_rows(result_df.drop("segment"), expected.to_arrow_table())
    assert result_df.isEmpty() or set(count_values(result_df, "segment")) == set(
        range(5)
    )


@pytest.mark.parametrize("size", ["typical", "large"])
def test_segments_have_low_within_cluster_variance(spark, request, size):
    users_pdf = runs.user_segments(spark, request.getfixturevalue(size)).toPandas()
    points = np.log1p(users_pdf.filter(like="n_").to_numpy())
    segments = users_pdf.segment.to_numpy()
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.97
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 4
    )
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


@pytest.mark.parametrize("n_views", [(3, 3), (1, 1, 200, 201, 202, 203)])
def test_up_to_five_distinct_points_get_separate_segments(spark, n_views):
    views = [
        {"user_id": f"u{user}"} for user, n in enumerate(n_views) for _ in range(n)
    ]
    segments = set(
        count_values(segment_users(facts(spark, *views)), "segment", "n_views")
    )
    assert segments == set(enumerate(sorted(set(n_views))))


def query_product_views(data_dir, comparison_op):
    query = f"""SELECT user_id, list(page)
                FROM (SELECT *, regexp_extract(page_url, '^[^?#]*') AS page FROM stored_facts)
                WHERE action = 'view' AND user_id IS NOT NULL AND contains(page, '/p/')
                  AND event_time {comparison_op} '2025-09-29'
                GROUP BY ALL"""
    return {user: set(pages) for user, pages in connect(data_dir).sql(query).fetchall()}


def collect_recommendations(spark, data_dir):
    by_user = defaultdict(list)
    for row in runs.page_recommendations(spark, data_dir).orderBy("position").collect():
        by_user[row.user_id].append(row)
    return by_user


def test_recommends_up_to_ten_unseen_pages_per_user(spark, data_dir):
    seen = query_product_views(data_dir, "<")
    recommended = collect_recommendations(spark, data_dir)
    pages = set().union(*seen.values())
    assert set(recommended) <= set(seen)
    for user, user_pages in seen.items():
        rows, unseen = recommended[user], pages - user_pages
        assert [row.position for row in rows] == list(
            range(1, min(10, len(unseen)) + 1)
        )
        assert len({row.page for row in rows} & unseen) == len(rows)
        scores = [row.score for row in rows]
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )


def test_recommendations_match_brute_force_top_k(spark, small_hot_keys, monkeypatch):
    monkeypatch.setattr(recommendations, "_FIRST_DEPTH", 2)
    monkeypatch.setattr(recommendations, "_DEEPENING", 3)
    rng = random.Random(3)
    pages = [f"/p/{n}" for n in range(60)]
    weights = [1 / rank for rank in range(1, 61)]
    histories = {
        f"u{n}": rng.choices(pages, weights, k=4 if n else 70) for n in range(200)
    }
    edge_weights = defaultdict(Counter)
    for a, b in (pair for history in histories.values() for pair in pairwise(history)):
        if a != b:
            edge_weights[a][b] += 1
            edge_weights[b][a] += 1
    viewer_counts = Counter(
        page for history in histories.values() for page in set(history)
    )

    def compute_top_scores(seen):
        scores = Counter(
            {page: n / viewer_counts.total() for page, n in viewer_counts.items()}
        )
        for page in seen:
            for neighbour, n in edge_weights[page].items():
                scores[neighbour] += n / edge_weights[page].total() / len(seen)
        return [score for page, score in scores.most_common() if page not in seen][:10]

    views = [
        {
            "user_id": user,
            "page_url": page,
            "event_time": utc("2025-01-04") + timedelta(minutes=n),
        }
        for user, history in histories.items()
        for n, page in enumerate(history)
    ]
    result_pdf = recommend_pages(facts(spark, *views), utc("2025-02-01")).toPandas()
    for user, history in histories.items():
        scores = result_pdf[result_pdf.user_id == user].sort_values("position").score
        assert list(scores) == pytest.approx(compute_top_scores(set(history)))


def test_splitting_long_histories_across_tasks_preserves_recommendations(
    spark, monkeypatch
):
    rng = random.Random(5)
    views = [
        {
            "user_id": f"u{user}",
            "page_url": f"/p/{rng.randrange(50)}",
            "event_time": time,
        }
        for user in range(30)
        for time in (utc("2025-01-04") + timedelta(minutes=n) for n in range(2 + user))
    ]

    def compute_recommendations():
        result_df = recommend_pages(facts(spark, *views), utc("2025-02-01"))
        return count_values(
            result_df, "user_id", "position", "page", "round(score, 12)"
        )

    baseline = compute_recommendations()
    monkeypatch.setattr(recommendations, "_OFFERS_PER_TASK", 1000)
    assert compute_recommendations() == baseline and len(baseline) == 300


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large):
    seen = query_product_views(large, "<")
    holdout = query_product_views(large, ">=")
    recommended = collect_recommendations(spark, large)
    viewer_counts = Counter(page for pages in seen.values() for page in pages)
    popular_pages = sorted(viewer_counts, key=lambda page: (-viewer_counts[page], page))
    hits = baseline_hits = 0
    for user in seen.keys() & holdout.keys():
        hits += any(row.page in holdout[user] for row in recommended[user])
        unseen = (page for page in popular_pages if page not in seen[user])
        baseline_hits += any(page in holdout[user] for page in islice(unseen, 10))
    assert hits > baseline_hits > 0


def test_forecast_covers_every_action_and_hour(spark, data_dir):
    result_df = runs.hourly_traffic_forecast(spark, data_dir)
    counts = count_values(
        shop.read_timed_events(spark, data_dir),
        "action",
        "date_trunc('hour', event_ts)",
    )
    hours = [runs.FORECAST_TRAINING[1] + timedelta(hours=n) for n in range(168)]
    actions = shop.allowed_actions(spark, data_dir)
    expected = {
        (action, hour, counts[action, hour]): 1 for action in actions for hour in hours
    }
    assert count_values(result_df, "action", "event_hour", "actual") == expected
    assert all(
        0 <= forecast < math.inf for forecast in count_values(result_df, "forecast")
    )


def test_forecast_beats_mean_baseline(spark, large):
    start, end = runs.FORECAST_TRAINING
    is_training = (col("event_ts") >= start) & (col("event_ts") < end)
    train_counts = count_values(
        shop.read_timed_events(spark, large).where(is_training), "action"
    )
    pdf = runs.hourly_traffic_forecast(spark, large).toPandas()
    baseline = pdf.action.map(train_counts) / ((end - start) / timedelta(hours=1))
    assert sum(abs(pdf.forecast - pdf.actual)) <= 0.75 * sum(abs(baseline - pdf.actual))


def test_forecast_is_robust_to_single_hour_spike(spark):
    start, end = runs.FORECAST_TRAINING
    hour = lit(start) + least("id", lit(479)) * timedelta(hours=1)
    spike_df = spark.range(5000).select(
        lit("view").alias("action"), hour.alias("event_ts")
    )
    assert count_values(
        forecast_hourly_volume(spike_df, ["view"], start, end), "forecast"
    ) == {1.0: 168}


def test_forecast_captures_weekly_peak_and_steady_traffic(spark):
    start, end = runs.FORECAST_TRAINING
    steady_df = spark.range(4800).selectExpr("'view' AS action", "id % 480 AS hour")
    weekly_df = spark.range(3000).selectExpr(
        "'signup' AS action", "30 + id % 3 * 168 AS hour"
    )
    event_ts = lit(start) + col("hour") * timedelta(hours=1)
    events_df = steady_df.union(weekly_df).withColumn("event_ts", event_ts)
    forecast_df = forecast_hourly_volume(events_df, ["view", "signup"], start, end)
    peak_df = forecast_df.where(
        col("event_hour") == start + timedelta(days=21, hours=30)
    )
    assert count_values(peak_df, "action", "forecast") == {
        ("view", 10): 1,
        ("signup", 1000): 1,
    }
    assert count_values(forecast_df, "forecast") == {10: 168, 0: 167, 1000: 1}


def test_every_session_is_scored_and_only_outliers_have_a_reason(spark, data_dir):
    result_df = runs.outlier_sessions(spark, data_dir)
    sessions = set(count_values(shop.events(spark, data_dir), "session_id")) - {None}
    assert count_values(result_df, "session_id") == dict.fromkeys(sessions, 1)
    assert result_df.where("score IS NULL OR is_unusual != isnotnull(reason)").isEmpty()


def test_known_crawlers_are_detected_from_behaviour_alone(spark, large):
    crawler_df = shop.events(spark, large).where("contains(user_agent, 'crawl')")
    crawlers = {
        session
        for session, n in count_values(crawler_df, "session_id").items()
        if session and n >= 20
    }
    result_df = runs.outlier_sessions(spark, large)
    flagged = set(count_values(result_df.where("is_unusual"), "session_id"))
    assert crawlers and crawlers <= flagged
    assert len(flagged) < 0.005 * result_df.count()


def test_low_rate_abuse_is_flagged_with_reason(spark):
    # Two synthetic outlier sessions: one with repeated purchases, one with many IP addresses.
    normal = [
        {"session_id": f"s{n % 60}", "event_time": str(n * 7)} for n in range(400)
    ]
    purchase = {"session_id": "buyer", "action": "purchase"}
    purchases = [purchase | {"event_time": f"{n}00"} for n in range(9)]
    multi_ip = [{"session_id": "roamer", "ip": f"192.0.2.{n}"} for n in range(9)]
    scored_df = flag_outlier_sessions(
        with_event_ts(events(spark, *normal, *purchases, *multi_ip))
    )
    flagged = count_values(scored_df.where("is_unusual"), "session_id", "reason")
    assert set(flagged) == {("buyer", "n_purchases"), ("roamer", "n_ips")}
