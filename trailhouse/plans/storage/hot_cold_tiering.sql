SELECT if(event_time >= TIMESTAMP '2025-10-05 18:00:00' - INTERVAL 30 DAY, 'hot', 'cold') AS tier,
       event_time::DATE AS event_day,
       count(*) AS n_rows,
       count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'purchase') AS purchases
FROM ${utc_facts}
GROUP BY ALL
