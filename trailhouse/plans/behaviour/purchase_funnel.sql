WITH sessions AS (
    SELECT min(event_time) FILTER (action = 'view') AS viewed,
           list(event_time) FILTER (action = 'add_to_cart') AS adds,
           list(event_time) FILTER (action = 'checkout') AS checkouts,
           list(event_time) FILTER (action = 'purchase') AS purchases
    FROM ${utc_facts}
    WHERE session_id IS NOT NULL
    GROUP BY session_id
), to_cart AS (
    SELECT *, list_min([t FOR t IN adds IF t >= viewed]) AS carted FROM sessions
), to_checkout AS (
    SELECT *, list_min([t FOR t IN checkouts IF t >= carted]) AS checked_out FROM to_cart
), to_purchase AS (
    SELECT *, list_min([t FOR t IN purchases IF t >= checked_out]) AS purchased FROM to_checkout
)
SELECT viewed::DATE AS entry_day, count(*) AS n_viewed, count(carted) AS n_carted,
       count(checked_out) AS n_checked_out, count(purchased) AS n_purchased,
       count(purchased) / count(*) AS conversion
FROM to_purchase
WHERE viewed IS NOT NULL
GROUP BY ALL
