WITH buyers AS (
    SELECT user_id, max(event_time) AS last_purchase, count(*) AS n_purchases,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM ${known_purchases}
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM buyers
