SELECT year, month, day, field,
       count(record) AS n_records,
       count(*) FILTER (malformed) AS n_malformed,
       count(record) FILTER (found IS NULL) AS n_absent,
       count(*) FILTER (found = 'NULL') AS n_null,
       count(*) FILTER (found NOT IN ('NULL', expected)) AS n_wrong_type
FROM (
    SELECT *, json_type(record, '$.' || field) AS found,
           if(field = 'attributes', 'OBJECT', 'VARCHAR') AS expected
    FROM (
        SELECT *, unnest([
            'event_time', 'user_id', 'session_id', 'action', 'page_url', 'user_agent', 'ip',
            'attributes'
        ]) AS field
        FROM ${parsed_lines}
    )
)
GROUP BY ALL
