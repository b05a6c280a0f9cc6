SELECT year, month, day,
       CASE WHEN lag >= 24 THEN 'days_late'
            WHEN lag >= 2 THEN 'hours_late'
            WHEN lag >= 0 THEN 'on_time'
            WHEN lag < 0 THEN 'ahead'
            ELSE 'unknown' END AS lag_class,
       count(*) AS n_rows, min(lag) AS min_lag, max(lag) AS max_lag,
       count(DISTINCT event_ts::DATE) AS n_event_days
FROM (
    SELECT *, date_diff('hour', date_trunc('hour', event_ts), arrival_hour) AS lag
    FROM ${timed_events}
)
GROUP BY ALL
