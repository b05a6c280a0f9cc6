WITH steps AS (
    SELECT DISTINCT session_id, event_time, action,
           CASE WHEN action = 'search' THEN attrs['query'] END AS query
    FROM stored_facts
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL AND action IS NOT NULL
), searches AS (
    SELECT query,
           lead(action) OVER in_order IS NULL AS is_exit,
           nullif(lead(query) OVER in_order, query) AS instead,
           event_time < max(event_time) FILTER (action = 'purchase') OVER (PARTITION BY session_id)
               AS before_purchase
    FROM steps
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_time, action, query NULLS FIRST)
    QUALIFY query IS NOT NULL
)
SELECT query,
       count(*) AS n_searches,
       count(*) FILTER (is_exit) AS n_exits,
       count(instead) AS n_reworded,
       count(*) FILTER (before_purchase) AS n_before_purchase,
       first(instead ORDER BY times_tried DESC, instead) AS next_query
FROM (SELECT *, count(instead) OVER (PARTITION BY query, instead) AS times_tried FROM searches)
GROUP BY query
