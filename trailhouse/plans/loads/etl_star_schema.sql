SELECT click_id, event_ts AS event_time, user_id, session_id, action, page_url, amount_text,
       year, month, day,
       min(event_ts) OVER user_day AS first_seen,
       max(event_ts) OVER user_day AS last_seen
FROM ${parsed_lines}
WHERE NOT malformed
WINDOW user_day AS (PARTITION BY user_id, year, month, day)
