WITH RECURSIVE views AS MATERIALIZED ${page_views}, reached(page, depth, via_page) USING KEY (page) AS (
    (SELECT page, 0, NULL::VARCHAR FROM views GROUP BY page ORDER BY count(*) DESC, page LIMIT 1)
    UNION ALL
    SELECT next_page, min(depth) + 1, min(page)
    FROM reached JOIN views USING (page)
    WHERE next_page NOT IN (SELECT page FROM recurring.reached)
    GROUP BY next_page
)
SELECT page, depth, via_page FROM (SELECT DISTINCT page FROM views) LEFT JOIN reached USING (page)
