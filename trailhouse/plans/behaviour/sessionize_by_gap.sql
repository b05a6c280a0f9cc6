WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM ${utc_facts}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time)
        AS visit_no
    FROM paused
)
SELECT user_id, visit_no, min(event_time) AS started, max(event_time) AS ended,
       count(DISTINCT click_id) AS n_events, count(DISTINCT session_id) AS n_session_ids
FROM numbered
GROUP BY ALL
