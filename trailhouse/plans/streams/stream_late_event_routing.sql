SELECT event_hour,
       count(*) FILTER (lag BETWEEN 0 AND 2) AS n_events,
       count(*) FILTER (lag BETWEEN 0 AND 2 AND action = 'purchase') AS n_purchases,
       count(*) FILTER (lag > 2) AS n_late,
       count(*) FILTER (lag < 0) AS n_ahead
FROM (
    SELECT action, date_trunc('hour', event_ts) AS event_hour,
           date_diff('hour', event_hour, arrival_hour) AS lag
    FROM ${timed_events}
    WHERE event_ts IS NOT NULL
)
GROUP BY ALL
