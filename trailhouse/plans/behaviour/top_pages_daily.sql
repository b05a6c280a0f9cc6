WITH counts AS (
    SELECT event_time::DATE AS event_day, page,
           count(DISTINCT click_id) AS n_views, count(DISTINCT user_id) AS n_users
    FROM ${utc_facts}
    WHERE action = 'view' AND event_time IS NOT NULL AND page IS NOT NULL
    GROUP BY ALL
)
SELECT today.event_day,
       row_number() OVER (PARTITION BY today.event_day ORDER BY today.n_views DESC, today.page)::INT
           AS position,
       today.page, today.n_views, today.n_users, coalesce(yesterday.n_views, 0) AS previous_views
FROM counts AS today
LEFT JOIN counts AS yesterday
    ON yesterday.page = today.page AND yesterday.event_day = today.event_day - 1
QUALIFY position <= 10
