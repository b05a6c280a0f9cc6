WITH days AS (
    SELECT arrival_day, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           sum(coalesce(cardinality(attrs), 0))::BIGINT AS n_attr_entries
    FROM ${utc_facts}
    WHERE length(click_id) <= 128
      AND greatest(length(page_url), 0) <= 2048
      AND greatest(length(user_id), length(session_id), length(action), 0) <= 64
    GROUP BY arrival_day
), refreshes (refresh_no, previous, latest) AS (
    VALUES (1, NULL, DATE '2025-10-01'),
           (2, DATE '2025-10-01', DATE '2025-10-04'),
           (3, DATE '2025-10-04', DATE '2025-10-05'),
           (4, DATE '2025-10-05', DATE '2025-10-05')
), held AS (
    SELECT *, arrival_day BETWEEN previous - 29 AND previous AS was_hot,
           arrival_day BETWEEN latest - 29 AND latest AS is_hot
    FROM refreshes, days
)
SELECT refresh_no, arrival_day,
       if(was_hot, n_rows, 0) AS rows_before,
       if(is_hot, n_rows, 0) AS rows_after,
       if(is_hot, n_users, 0) AS n_users,
       if(is_hot, n_attr_entries, 0) AS n_attr_entries
FROM held
WHERE was_hot OR is_hot
