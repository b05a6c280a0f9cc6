WITH hits AS (
    SELECT session_id, event_time::DATE AS event_day, attrs['code'] AS code,
           min(event_time) AS hit_at, count(DISTINCT click_id) AS n_errors
    FROM ${utc_facts}
    WHERE action = 'error' AND session_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT session_id, event_day, code, n_errors,
           bool_or(action = 'add_to_cart' AND event_time <= hit_at) AS had_cart,
           bool_or(action = 'purchase' AND event_time > hit_at) AS bought
    FROM hits JOIN ${utc_facts} USING (session_id)
    GROUP BY ALL
)
SELECT event_day, code,
       sum(n_errors)::BIGINT AS n_errors,
       count(*) AS n_sessions,
       count(*) FILTER (had_cart) AS n_with_cart,
       count(*) FILTER (had_cart AND bought) AS n_recovered
FROM followed
GROUP BY event_day, code
