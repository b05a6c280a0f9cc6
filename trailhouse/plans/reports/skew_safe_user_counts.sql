SELECT user_id,
       count(*) AS n_rows,
       count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'purchase') AS purchases,
       count(DISTINCT click_id) AS n_click_ids,
       count(DISTINCT session_id) AS n_sessions,
       count(DISTINCT page_url) AS n_urls
FROM stored_facts
GROUP BY ALL
