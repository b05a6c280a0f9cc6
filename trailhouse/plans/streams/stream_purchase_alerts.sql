SELECT object_key AS source_file, user_id, session_id, event_time, amount_text AS amount, page_url,
       line AS raw
FROM ${parsed_lines}
WHERE action = 'purchase'
