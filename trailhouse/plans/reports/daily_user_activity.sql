SELECT user_id, event_time::DATE::TIMESTAMP AS day, count(*) AS clicks
FROM ${utc_facts}
WHERE arrival_day = DATE '2025-10-04'
GROUP BY user_id, event_time::DATE
ORDER BY event_time::DATE DESC NULLS LAST, user_id NULLS LAST
LIMIT 100
