SELECT click_id, event_ts AS event_time, user_id, session_id, action, page_url, amount_text,
       year, month, day
FROM ${parsed_lines}
WHERE NOT malformed
