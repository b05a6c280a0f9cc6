SELECT object_key AS source_file, line_no, user_id, amount_text AS amount,
       '{"raw":' || line || ',' || substr(json_object(
           'user_id', user_id, 'session_id', session_id, 'event_time', event_time,
           'amount', amount_text, 'page_url', page_url
       ), 2) AS message
FROM ${parsed_lines} SEMI JOIN ${announced_files} USING (object_key)
WHERE action = 'purchase'
