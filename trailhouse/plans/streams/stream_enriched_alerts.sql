WITH users AS (
    SELECT user_id, list(ip) AS addresses, make_timestamp(epoch_us(min(first_seen))) AS first_seen
    FROM stored_users
    GROUP BY user_id
)
SELECT user_id, session_id, ip, event_ts AS event_time, amount,
       addresses IS NOT NULL AS known_user,
       coalesce(list_contains(addresses, ip), false) AS known_ip,
       first_seen
FROM ${timed_events} LEFT JOIN users USING (user_id)
WHERE action = 'purchase'
