WITH lines AS (
    SELECT object_key, arrival_hour, coalesce(changed_at, landed_at) AS written_at, last_request,
           written_at IS NULL OR last_request IS NULL OR written_at > last_request AS missed
    FROM ${parsed_lines}
    LEFT JOIN ${announced_files} USING (object_key)
    LEFT JOIN (
        SELECT object_key, make_timestamp(epoch_us(min(landed_at))) AS landed_at
        FROM raw_files GROUP BY ALL
    ) USING (object_key)
    LEFT JOIN (
        SELECT arrival_hour, max(requested_at) AS last_request FROM ${requested_hours} GROUP BY ALL
    ) USING (arrival_hour)
)
SELECT arrival_hour, last_request,
       CASE WHEN last_request IS NULL THEN 'never_requested'
            WHEN max(written_at) > last_request THEN 'written_later'
            ELSE 'unannounced' END AS problem,
       count(DISTINCT object_key) AS n_files,
       count(DISTINCT object_key) FILTER (missed) AS n_missed_files,
       count(*) FILTER (missed) AS n_missed_lines
FROM lines
GROUP BY arrival_hour, last_request
HAVING bool_or(missed)
