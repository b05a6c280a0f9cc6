WITH agents AS (
    SELECT user_id, event_ts AS valid_from, max(user_agent) AS user_agent
    FROM ${timed_events}
    WHERE user_id IS NOT NULL AND user_agent IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM agents
    QUALIFY user_agent IS DISTINCT FROM lag(user_agent) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, row_number() OVER in_order AS version, user_agent, valid_from,
       lead(valid_from) OVER in_order AS valid_to,
       lead(valid_from) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY user_id ORDER BY valid_from)
