SELECT click_id, event_ts AS event_time, user_id, action, amount_text
FROM ${timed_events}
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND action IN (FROM allowed_actions)
QUALIFY row_number() OVER (
    PARTITION BY click_id, event_ts
    ORDER BY arrival_hour, user_id, session_id, action, page_url, amount_text
) = 1
