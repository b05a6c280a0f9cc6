SELECT event_time, user_id, session_id, action, page_url, user_agent, ip, amount_text,
       CASE WHEN attributes_type = 'OBJECT'
            THEN len(json_keys(record, '$.attributes')) END::INT AS n_attributes,
       malformed, year, month, day, hour
FROM ${parsed_lines}
WHERE year BETWEEN '2020' AND '2035'
