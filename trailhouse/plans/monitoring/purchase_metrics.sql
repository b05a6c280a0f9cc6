SELECT date_trunc('hour', event_ts) AS event_hour,
       count(*) AS n_events,
       count(*) FILTER (action = 'purchase') AS n_purchases,
       count(*) FILTER (action = 'purchase' AND amount IS NULL) AS n_without_amount
FROM ${timed_events}
GROUP BY ALL
