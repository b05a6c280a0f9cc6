WITH paused AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                         + INTERVAL 30 MINUTE AS after_pause
    FROM ${timed_events}
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit_no
    FROM paused
)
SELECT user_id, min(event_ts) AS started, max(event_ts) AS ended,
       count(*) AS n_events, count(*) FILTER (action = 'purchase') AS n_purchases
FROM numbered
GROUP BY user_id, visit_no
