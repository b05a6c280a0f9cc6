SELECT user_id, event_time::DATE::TIMESTAMP AS day,
       count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'purchase') AS purchases
FROM ${utc_facts} JOIN ${current_users} USING (user_id)
WHERE event_time >= TIMESTAMP '2025-10-05 18:00:00' - INTERVAL 7 DAY
  AND arrival_day BETWEEN DATE '2025-09-06' AND DATE '2025-10-05'
  AND length(click_id) <= 128
  AND greatest(length(page_url), 0) <= 2048
  AND greatest(length(user_agent), 0) <= 1024
  AND greatest(length(user_id), length(session_id), length(action), length(ip)) <= 64
GROUP BY user_id, event_time::DATE
ORDER BY event_time::DATE DESC, user_id
