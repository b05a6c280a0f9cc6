SELECT date_trunc('hour', event_time) AS event_hour,
       max(active) AS peak_sessions,
       first(event_time ORDER BY active DESC, event_time) AS peak_time
FROM (
    SELECT event_time, count(DISTINCT session_id) OVER (
        ORDER BY epoch_us(event_time) RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW
    ) AS active
    FROM ${utc_facts}
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ALL
