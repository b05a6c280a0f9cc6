SELECT field,
       CASE WHEN found = 'VARCHAR' THEN 'string'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS json_type,
       field IN (
           'event_time', 'user_id', 'session_id', 'action', 'page_url', 'user_agent', 'ip',
           'attributes'
       ) AS declared,
       count(*) AS n_records, min(arrival_hour) AS first_hour, max(arrival_hour) AS last_hour
FROM (
    SELECT arrival_hour, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS found
    FROM ${parsed_lines}
)
GROUP BY ALL
