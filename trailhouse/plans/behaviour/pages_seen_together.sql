WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS n_sessions
    FROM (SELECT DISTINCT session_id, page FROM ${utc_facts} WHERE action = 'view')
    WHERE session_id IS NOT NULL AND page IS NOT NULL
)
SELECT a.page AS page_a, b.page AS page_b, count(*) AS n_both,
       a.n_sessions AS n_a, b.n_sessions AS n_b,
       count(*) * (SELECT count(DISTINCT session_id) FROM seen) / (a.n_sessions * b.n_sessions) AS lift
FROM seen AS a JOIN seen AS b ON a.session_id = b.session_id AND a.page < b.page
GROUP BY a.page, b.page, a.n_sessions, b.n_sessions
HAVING count(*) >= 3
