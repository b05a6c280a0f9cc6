SELECT *, count(*) AS n_rows
FROM (
    SELECT 'events' AS table_name, year, month, day, hour FROM ${parsed_lines}
    UNION ALL
    SELECT 'fact_clicks', year, month, day, NULL FROM stored_facts
    UNION ALL
    SELECT 'dim_users', year, month, day, NULL FROM stored_users
)
GROUP BY ALL
