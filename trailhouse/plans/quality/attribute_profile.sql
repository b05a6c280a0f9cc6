WITH entries AS (
    SELECT action, unnest(map_keys(attrs)) AS attr_key, unnest(map_values(attrs)) AS value
    FROM stored_facts
)
SELECT action, attr_key,
       count(*) AS n_rows,
       count(*) FILTER (value IS NULL) AS n_null,
       count(DISTINCT value) AS n_distinct,
       max(length(value))::INT AS max_length,
       any_value(value ORDER BY frequency DESC, value) AS top_value
FROM (SELECT *, count(*) OVER (PARTITION BY action, attr_key, value) AS frequency FROM entries)
GROUP BY ALL
