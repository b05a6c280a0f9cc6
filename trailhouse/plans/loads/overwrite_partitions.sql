SELECT year, month, day, replaced,
       count(*) AS n_rows,
       count(DISTINCT click_id) AS n_click_ids,
       count(*) FILTER (action = 'purchase') AS n_purchases,
       min(event_time) AS first_event,
       max(event_time) AS last_event
FROM (
    SELECT year, month, day, false AS replaced, click_id, action, event_time
    FROM ${utc_facts} ANTI JOIN raw_events USING (year, month, day)
    UNION ALL
    SELECT year, month, day, true, click_id, action, event_ts FROM ${timed_events}
)
GROUP BY ALL
