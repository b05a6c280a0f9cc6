WITH RECURSIVE steps AS MATERIALIZED (
    SELECT DISTINCT session_id, event_time, page, purchased_at IS NOT NULL AS bought
    FROM (
        SELECT *, min(event_time) FILTER (action = 'purchase') OVER (PARTITION BY session_id)
            AS purchased_at
        FROM ${utc_facts}
        WHERE session_id IS NOT NULL AND event_time IS NOT NULL
    )
    WHERE action = 'view' AND page IS NOT NULL AND coalesce(event_time < purchased_at, true)
), moves AS MATERIALIZED (
    SELECT *, lead(page) OVER (PARTITION BY session_id ORDER BY event_time, page) AS next_page
    FROM steps
), chances AS (
    SELECT 0 AS iteration, page, count(*) AS n_moves, 0::DOUBLE AS chance FROM moves GROUP BY page
    UNION ALL
    SELECT iteration + 1, moves.page, count(*), avg(if(next_page IS NULL, bought::INT, chance))
    FROM moves JOIN chances ON chances.page = coalesce(next_page, moves.page)
    WHERE iteration < 20
    GROUP BY iteration, moves.page
)
SELECT page, n_moves, chance FROM chances WHERE iteration = 20
