SELECT year, month, day, line,
       CASE WHEN malformed THEN 'malformed'
            WHEN attributes_type NOT IN ('NULL', 'OBJECT') THEN 'wrong_type'
            WHEN user_id IS NULL THEN 'null_user'
            WHEN event_ts IS NULL THEN 'bad_time'
            WHEN action IS NULL OR action NOT IN (FROM allowed_actions) THEN 'bad_action'
       END AS reason
FROM ${parsed_lines}
WHERE reason IS NOT NULL
