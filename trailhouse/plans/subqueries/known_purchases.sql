-- The distinct purchases that have a user and a time.
SELECT DISTINCT click_id, user_id, event_time, amount
FROM ${utc_facts}
WHERE action = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL
