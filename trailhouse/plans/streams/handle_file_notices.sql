WITH announced AS (
    SELECT object_key, count(DISTINCT notice_id) AS n_notices
    FROM object_notices
    WHERE bucket_name = 'site-raw'
      AND event_name IN ('PutObject', 'CompleteMultipartUpload')
      AND starts_with(object_key, 'weblog/')
    GROUP BY object_key
)
SELECT object_key,
       CASE WHEN count(line) = 0 THEN 'missing'
            WHEN min(arrival_hour) < TIMESTAMP '2025-10-05' THEN 'handled'
            ELSE 'retried' END AS status,
       n_notices,
       count(line) AS n_lines,
       count(*) FILTER (malformed) AS n_malformed,
       count(*) FILTER (action = 'purchase') AS n_alerts,
       count(*) FILTER (action = 'purchase') AS n_messages
FROM announced
LEFT JOIN ${parsed_lines} USING (object_key)
GROUP BY object_key, n_notices
