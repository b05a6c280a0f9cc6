WITH facts AS ${utc_facts}, used AS (
    SELECT user_id, date_trunc('week', event_time)::DATE AS week,
           date_trunc('week', min(event_time) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM facts
    WHERE user_id IS NOT NULL
      AND event_time::DATE >= (SELECT min(arrival_day) FROM facts)
      AND event_time::DATE <= (SELECT max(arrival_day) FROM facts)
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM used GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no,
       count(DISTINCT user_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM used JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
