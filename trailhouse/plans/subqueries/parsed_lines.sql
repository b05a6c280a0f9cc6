-- The raw lines with their arrival hour and, for records, their fields, instant and id.
WITH records AS (
    SELECT *,
           split_part(object_key, '/', 2) AS year,
           split_part(object_key, '/', 3) AS month,
           split_part(object_key, '/', 4) AS day,
           split_part(object_key, '/', 5) AS hour,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record
    FROM raw_lines
), fields AS (
    SELECT *,
           record IS NULL AS malformed,
           record ->> 'event_time' AS event_time,
           record ->> 'user_id' AS user_id,
           record ->> 'session_id' AS session_id,
           record ->> 'action' AS action,
           record ->> 'page_url' AS page_url,
           record ->> 'user_agent' AS user_agent,
           record ->> 'ip' AS ip,
           record ->> '$.attributes.amount' AS amount_text,
           json_type(record, '$.attributes') AS attributes_type,
           make_timestamp(year::INT, month::INT, day::INT, hour::INT, 0, 0) AS arrival_hour
    FROM records
)
SELECT *, ${id_from_fields} AS click_id
FROM (SELECT *, ${time_from_text} AS event_ts FROM fields)
