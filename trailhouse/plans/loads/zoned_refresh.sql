WITH checked AS (
    SELECT *,
           coalesce(
               coalesce(attributes_type, 'NULL') IN ('NULL', 'OBJECT') AND user_id IS NOT NULL
               AND event_ts IS NOT NULL AND action IN (SELECT action FROM allowed_actions),
               false
           ) AS clean
    FROM ${parsed_lines}
), dated AS (
    SELECT *, min(arrival_hour) FILTER (clean) OVER (PARTITION BY click_id) AS first_arrival
    FROM checked
)
SELECT year, month, day,
       count(*) AS n_lines,
       count(*) FILTER (NOT clean) AS n_quarantined,
       count(*) FILTER (clean) AS n_clean,
       count(DISTINCT hour) FILTER (clean) AS n_clean_hours,
       count(DISTINCT click_id) FILTER (clean AND arrival_hour = first_arrival) AS n_facts,
       count(DISTINCT user_id) FILTER (clean) AS n_users
FROM dated
GROUP BY ALL
