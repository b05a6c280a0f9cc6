-- Each distinct view of a session, with its place in the session and the view after it.
SELECT *,
       row_number() OVER in_order AS view_no,
       lead(page) OVER in_order AS next_page,
       lead(event_time) OVER in_order AS next_time
FROM (
    SELECT DISTINCT session_id, event_time, page
    FROM ${utc_facts}
    WHERE action = 'view' AND session_id IS NOT NULL AND event_time IS NOT NULL AND page IS NOT NULL
)
WINDOW in_order AS (PARTITION BY session_id ORDER BY event_time, page)
