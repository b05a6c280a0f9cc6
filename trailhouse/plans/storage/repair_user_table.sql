WITH spans AS (
    SELECT user_id, year, month, day, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM ${utc_facts}
    GROUP BY user_id, year, month, day
)
SELECT s.user_id, s.first_seen, s.last_seen, u.user_agent, u.ip, s.year, s.month, s.day,
       CASE WHEN u.year IS NULL THEN 'inserted'
            WHEN epoch_us(u.first_seen) IS DISTINCT FROM epoch_us(s.first_seen)
              OR epoch_us(u.last_seen) IS DISTINCT FROM epoch_us(s.last_seen) THEN 'corrected'
            ELSE 'unchanged' END AS outcome
FROM spans AS s
LEFT JOIN stored_users AS u
    ON u.user_id IS NOT DISTINCT FROM s.user_id
    AND u.year = s.year AND u.month = s.month AND u.day = s.day
