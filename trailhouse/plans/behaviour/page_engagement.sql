SELECT page,
       count(*) AS n_views,
       count(*) FILTER (view_no = 1) AS n_entries,
       count(*) FILTER (next_page IS NULL) AS n_exits,
       count(*) FILTER (view_no = 1 AND next_page IS NULL) AS n_bounces,
       median(dwell) FILTER (dwell <= 1800) AS median_dwell
FROM (SELECT *, (epoch_us(next_time) - epoch_us(event_time)) / 1e6 AS dwell FROM ${page_views})
GROUP BY ALL
