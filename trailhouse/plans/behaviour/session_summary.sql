SELECT session_id, min(event_time) AS started, max(event_time) AS ended,
       count(DISTINCT click_id) AS n_events,
       count(DISTINCT click_id) FILTER (action = 'purchase') AS n_purchases,
       count(DISTINCT user_id) AS n_users,
       any_value(page ORDER BY event_time, page) FILTER (event_time IS NOT NULL) AS entry_page,
       any_value(page ORDER BY event_time DESC, page DESC) FILTER (event_time IS NOT NULL) AS exit_page
FROM ${utc_facts}
WHERE session_id IS NOT NULL
GROUP BY ALL
