SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       any_value(user_agent ORDER BY event_ts DESC NULLS LAST, user_agent DESC) AS user_agent,
       any_value(ip ORDER BY event_ts DESC NULLS LAST, ip DESC) AS ip,
       year, month, day
FROM ${timed_events}
GROUP BY ALL
