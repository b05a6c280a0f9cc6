SELECT delay_hours,
       count(*) AS n_copies,
       sum(count(*)) OVER (ORDER BY delay_hours) / sum(count(*)) OVER () AS share_caught
FROM (
    SELECT date_diff('hour', first(arrival_hour) OVER in_order, arrival_hour) AS delay_hours
    FROM ${timed_events}
    WINDOW in_order AS (PARTITION BY click_id ORDER BY arrival_hour)
    QUALIFY row_number() OVER in_order > 1
)
GROUP BY delay_hours
