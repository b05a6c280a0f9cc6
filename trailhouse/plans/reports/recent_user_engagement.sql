SELECT user_id, event_time::DATE::TIMESTAMP AS day,
       count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'purchase') AS purchases
FROM ${utc_facts}
WHERE event_time >= TIMESTAMP '2025-10-05 18:00:00' - INTERVAL 7 DAY
  AND user_id IN (SELECT user_id FROM stored_users)
GROUP BY user_id, event_time::DATE
ORDER BY event_time::DATE DESC, user_id
