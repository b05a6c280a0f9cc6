SELECT event_time::DATE AS event_day, action,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users, max(arrival_day) AS last_arrival
FROM ${utc_facts}
GROUP BY ALL
