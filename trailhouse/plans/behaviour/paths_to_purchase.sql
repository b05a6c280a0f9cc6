WITH steps AS (
    SELECT DISTINCT session_id, event_time, action
    FROM ${utc_facts}
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL AND action IS NOT NULL
), buyers AS (
    SELECT session_id, min(event_time) AS purchased_at FROM steps WHERE action = 'purchase' GROUP BY ALL
), run_starts AS (
    SELECT * FROM steps JOIN buyers USING (session_id)
    WHERE event_time < purchased_at
    QUALIFY action IS DISTINCT FROM
        lag(action) OVER (PARTITION BY session_id ORDER BY event_time, action)
), paths AS (
    SELECT coalesce(array_to_string(list(action ORDER BY event_time, action)[-5:], '>'), '') AS path
    FROM buyers LEFT JOIN run_starts USING (session_id)
    GROUP BY session_id
)
SELECT path, count(*) AS n_sessions, count(*) / (SELECT count(*) FROM buyers) AS share
FROM paths
GROUP BY path
