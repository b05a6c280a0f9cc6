SELECT user_id, count(*) AS n_events, max(in_minute) AS peak_events,
       first(event_time ORDER BY in_minute DESC, event_time) AS peak_time
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY user_id
        ORDER BY epoch_us(event_time) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS in_minute
    FROM (SELECT DISTINCT user_id, event_time, click_id FROM ${utc_facts})
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ALL
