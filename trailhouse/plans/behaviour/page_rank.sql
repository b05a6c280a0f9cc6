WITH RECURSIVE views AS MATERIALIZED ${page_views}, nodes AS MATERIALIZED (
    SELECT page, count(*) FILTER (next_page != page) AS n_moves, count(*) OVER () AS n_pages
    FROM views
    GROUP BY page
), scores AS (
    SELECT 0 AS iteration, page, 1 / n_pages AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, page,
           0.15 / n_pages + 0.85 * coalesce(received, 0)
           + 0.85 * sum(if(n_moves = 0, score, 0)) OVER () / n_pages
    FROM scores
    JOIN nodes USING (page)
    LEFT JOIN (
        SELECT next_page AS page, sum(score / n_moves) AS received
        FROM scores JOIN nodes USING (page) JOIN views USING (page)
        WHERE next_page != scores.page
        GROUP BY next_page
    ) USING (page)
    WHERE iteration < 20
)
SELECT page, score FROM scores WHERE iteration = 20
