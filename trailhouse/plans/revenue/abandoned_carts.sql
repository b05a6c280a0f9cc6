WITH known AS (
    SELECT * FROM ${utc_facts}
    WHERE user_id IS NOT NULL AND event_time <= TIMESTAMP '2025-10-05 18:00:00'
), carts AS (
    SELECT user_id, session_id, max(event_time) AS last_added, count(DISTINCT click_id) AS n_adds
    FROM known
    WHERE action = 'add_to_cart' AND session_id IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT *, (
        SELECT min(event_time) FROM known
        WHERE action = 'purchase' AND known.user_id = carts.user_id AND event_time >= last_added
    ) AS next_purchase
    FROM carts
)
SELECT *
FROM followed
WHERE last_added <= TIMESTAMP '2025-10-04 18:00:00'
  AND coalesce(next_purchase > last_added + INTERVAL 24 HOUR, true)
