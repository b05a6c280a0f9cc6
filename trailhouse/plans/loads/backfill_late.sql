SELECT year, month, day,
       count(DISTINCT object_key) FILTER (late) AS n_late_files,
       bool_or(late) AS rebuilt,
       count(record) FILTER (NOT late) AS facts_before,
       count(record) AS facts_after,
       count(DISTINCT [user_id]) FILTER (NOT malformed AND NOT late) AS users_before,
       count(DISTINCT [user_id]) FILTER (NOT malformed) AS users_after
FROM (
    SELECT *, coalesce(announced_at > arrival_hour + INTERVAL 2 HOUR, true) AS late
    FROM ${parsed_lines} LEFT JOIN ${announced_files} USING (object_key)
)
GROUP BY ALL
