SELECT click_id, count(*) AS n_rows, count(DISTINCT arrival_day) AS n_arrival_days,
       CASE WHEN count(DISTINCT (user_id, session_id, event_time, action, page_url)) > 1
                THEN 'different_events'
            WHEN count(DISTINCT [list_sort(map_entries(attrs))]) > 1 THEN 'different_attrs'
            ELSE 'repeat' END AS kind
FROM ${utc_facts}
GROUP BY click_id
HAVING count(*) > 1
