WITH retried AS (
    SELECT object_key, record
    FROM ${parsed_lines}
    WHERE attributes_type != 'OBJECT'
    UNION ALL
    SELECT object_key, unnest(json_extract(CASE WHEN json_valid(line) THEN line END, '$[*]'))
    FROM raw_lines
)
SELECT object_key AS source_file,
       record ->> 'user_id' AS user_id,
       record ->> 'session_id' AS session_id,
       record ->> 'event_time' AS event_time,
       record ->> '$.attributes.amount' AS amount,
       record ->> 'page_url' AS page_url
FROM retried
WHERE (record ->> 'action') = 'purchase'
