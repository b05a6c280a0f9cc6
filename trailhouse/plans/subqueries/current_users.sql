-- The daily user rows collapsed to one per user.
SELECT user_id,
       make_timestamp(epoch_us(min(first_seen))) AS first_seen,
       make_timestamp(epoch_us(max(last_seen))) AS last_seen,
       any_value(user_agent ORDER BY last_seen DESC NULLS LAST, user_agent DESC) AS user_agent,
       any_value(ip ORDER BY last_seen DESC NULLS LAST, ip DESC) AS ip
FROM stored_users
WHERE user_id IS NOT NULL
GROUP BY user_id
