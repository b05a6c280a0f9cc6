WITH facts AS ${utc_facts}, hours AS (
    SELECT unnest(generate_series(
        min(arrival_day)::TIMESTAMP, max(arrival_day) + INTERVAL 23 HOUR, INTERVAL 1 HOUR
    )) AS event_hour
    FROM facts
), counts AS (
    SELECT event_hour, count(action) AS n_purchases
    FROM hours
    LEFT JOIN facts ON action = 'purchase' AND date_trunc('hour', event_time) = event_hour
    GROUP BY ALL
)
SELECT this.event_hour, this.n_purchases,
       avg(past.n_purchases) AS baseline_mean,
       stddev_samp(past.n_purchases) AS baseline_stddev,
       CASE WHEN count(DISTINCT past.n_purchases) > 1
            THEN (this.n_purchases - baseline_mean) / baseline_stddev END AS z_score
FROM counts AS this
JOIN counts AS past
    ON hour(past.event_hour) = hour(this.event_hour)
   AND this.event_hour::DATE - past.event_hour::DATE BETWEEN 1 AND 14
GROUP BY this.event_hour, this.n_purchases
HAVING count(*) = 14
