WITH requests AS ${requested_hours}, loaded AS (
    SELECT * FROM ${parsed_lines} WHERE arrival_hour IN (SELECT arrival_hour FROM requests)
), hours AS (
    SELECT arrival_hour, count(record) AS n_records FROM loaded GROUP BY ALL
), days AS (
    SELECT arrival_hour::DATE AS arrival_day,
           count(record) AS day_facts,
           count(DISTINCT [user_id]) FILTER (NOT malformed) AS day_users
    FROM loaded
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN requests.arrival_hour IS NULL THEN 'usage_error'
            WHEN n_records IS NULL THEN 'no_data'
            ELSE 'loaded' END AS status,
       n_records, day_facts, day_users
FROM requests
LEFT JOIN hours ON hours.arrival_hour = requests.arrival_hour
LEFT JOIN days ON days.arrival_day = hours.arrival_hour::DATE
