SELECT window_start,
       count(*) AS n_events,
       count(*) FILTER (action = 'purchase') AS n_purchases,
       coalesce(sum(amount) FILTER (action = 'purchase'), 0)::DECIMAL(22, 2) AS revenue
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM ${timed_events}
    WHERE event_ts IS NOT NULL
)
GROUP BY ALL
