SELECT event_time,
       CASE WHEN event_time IS NULL THEN 'missing'
            WHEN event_ts IS NULL THEN 'unreadable'
            WHEN event_time LIKE '____-%' THEN 'iso'
            ELSE 'epoch' END AS form,
       event_ts, count(*) AS n_rows
FROM ${timed_events}
GROUP BY ALL
