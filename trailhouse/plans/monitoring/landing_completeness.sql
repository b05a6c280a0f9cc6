WITH files AS (
    SELECT object_key, arrival_hour, count(*) AS size FROM ${parsed_lines} GROUP BY ALL
), hours AS (
    SELECT unnest(generate_series(min(arrival_hour), max(arrival_hour), INTERVAL 1 HOUR))
        AS arrival_hour
    FROM files
), objects AS (
    SELECT object_key, size, announced_at FROM files FULL JOIN ${announced_files} USING (object_key)
)
SELECT arrival_hour,
       count(size) AS n_files,
       coalesce(sum(size), 0)::BIGINT AS n_lines,
       count(announced_at) AS n_announced,
       count(size) FILTER (announced_at IS NULL) AS n_unannounced,
       count(announced_at) FILTER (size IS NULL) AS n_without_lines
FROM hours LEFT JOIN objects ON starts_with(object_key, strftime(arrival_hour, 'weblog/%Y/%m/%d/%H/'))
GROUP BY ALL
