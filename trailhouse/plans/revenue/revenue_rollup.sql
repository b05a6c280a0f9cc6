WITH purchases AS (
    SELECT DISTINCT click_id, user_id, event_time, event_time::DATE AS event_day,
           attrs['category'] AS category, amount
    FROM ${utc_facts}
    WHERE action = 'purchase'
)
SELECT CASE grouping(event_day, category)
           WHEN 0 THEN 'day_category' WHEN 1 THEN 'day' WHEN 2 THEN 'category' ELSE 'total'
       END AS grain,
       event_day, category,
       count(*) AS n_purchases, count(amount) AS n_priced, count(DISTINCT user_id) AS n_buyers,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
FROM purchases
GROUP BY CUBE (event_day, category)
HAVING count(*) > 0
