SELECT user_id, event_time::DATE AS event_day,
       count(*) AS n_events,
       count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'purchase') AS purchases
FROM ${utc_facts}
GROUP BY ALL
