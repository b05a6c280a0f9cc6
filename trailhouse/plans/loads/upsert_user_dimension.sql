WITH user_rows AS (
    SELECT user_id, make_timestamp(epoch_us(first_seen)) AS first_seen,
           make_timestamp(epoch_us(last_seen)) AS last_seen, user_agent, ip
    FROM stored_users
    UNION ALL
    SELECT user_id, event_ts, event_ts, user_agent, ip FROM ${timed_events}
), merged AS (
    SELECT user_id, min(first_seen) AS first_seen, max(last_seen) AS last_seen,
           any_value(user_agent ORDER BY last_seen DESC NULLS LAST, user_agent DESC) AS user_agent,
           any_value(ip ORDER BY last_seen DESC NULLS LAST, ip DESC) AS ip
    FROM user_rows
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT merged.*,
       CASE WHEN earlier.user_id IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged LEFT JOIN ${current_users} AS earlier ON earlier.user_id = merged.user_id
