WITH counts AS (
    SELECT *, count(*) AS n_rows
    FROM (
        SELECT unnest(['user_id', 'session_id', 'page_url']) AS key_name,
               unnest([user_id, session_id, page_url]) AS key_value
        FROM stored_facts
    )
    GROUP BY ALL
)
SELECT key_name,
       row_number() OVER (of_key ORDER BY n_rows DESC, key_value NULLS LAST)::INT AS position,
       key_value, n_rows,
       n_rows / sum(n_rows) OVER of_key AS share,
       n_rows / avg(n_rows) OVER of_key AS times_mean
FROM counts
WINDOW of_key AS (PARTITION BY key_name)
QUALIFY position <= 20
