WITH active AS (
    SELECT *, min(active_day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, event_time::DATE AS active_day FROM ${utc_facts})
    WHERE user_id IS NOT NULL AND active_day IS NOT NULL
)
SELECT event_day,
       count(*) FILTER (active_day = event_day) AS users_1d,
       count(DISTINCT user_id) FILTER (active_day > event_day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       count(*) FILTER (first_day = event_day) AS new_users
FROM (SELECT DISTINCT active_day AS event_day FROM active)
JOIN active ON active_day BETWEEN event_day - 29 AND event_day
GROUP BY ALL
