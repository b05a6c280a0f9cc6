SELECT arrival_hour,
       count(*) AS n_purchases,
       count(*) FILTER (announced_at IS NULL) AS n_unannounced,
       count(delay) AS n_timed,
       count(*) FILTER (delay <= 3600) AS n_within_hour,
       max(delay) AS max_delay,
       median(delay) AS median_delay
FROM (
    SELECT arrival_hour, announced_at,
           CASE WHEN event_ts <= announced_at
                THEN (epoch_us(announced_at) - epoch_us(event_ts)) / 1e6 END AS delay
    FROM ${parsed_lines} LEFT JOIN ${announced_files} USING (object_key)
    WHERE action = 'purchase'
)
GROUP BY arrival_hour
