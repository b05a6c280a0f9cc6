SELECT click_id, event_ts AS event_time, user_id, session_id, action, page_url, amount_text,
       year, month, day
FROM ${timed_events}
WHERE click_id NOT IN (SELECT click_id FROM stored_facts)
QUALIFY row_number() OVER (
    PARTITION BY click_id
    ORDER BY arrival_hour, user_id, session_id, event_ts, action, page_url, amount_text
) = 1
