WITH truth AS (
    SELECT to_json([user_id]) AS user_key, user_id AS fact_user, year, month, day, count(*) AS n_rows,
           min(event_time) AS true_first, max(event_time) AS true_last
    FROM ${utc_facts}
    GROUP BY ALL
), claims AS (
    SELECT to_json([user_id]) AS user_key, user_id AS row_user, year, month, day, true AS has_row,
           make_timestamp(epoch_us(first_seen)) AS first_seen,
           make_timestamp(epoch_us(last_seen)) AS last_seen
    FROM stored_users
)
SELECT coalesce(fact_user, row_user) AS user_id, year, month, day,
       CASE WHEN has_row IS NULL THEN 'no_user_row'
            WHEN n_rows IS NULL THEN 'no_facts'
            WHEN first_seen IS DISTINCT FROM true_first OR last_seen IS DISTINCT FROM true_last
                THEN 'wrong_times'
       END AS problem,
       coalesce(n_rows, 0) AS n_facts, first_seen, last_seen, true_first, true_last
FROM truth FULL JOIN claims USING (user_key, year, month, day)
WHERE problem IS NOT NULL
