SELECT page AS from_page, next_page AS to_page,
       count(*) AS n_moves,
       count(DISTINCT session_id) AS n_sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS probability
FROM ${page_views}
WHERE next_page IS NOT NULL
GROUP BY page, next_page
