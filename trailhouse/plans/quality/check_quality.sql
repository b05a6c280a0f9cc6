SELECT year, month, day, hour,
       count(*) AS n_rows,
       count(*) FILTER (user_id IS NULL) AS n_null_user,
       count(*) FILTER (event_ts IS NULL) AS n_bad_time,
       count(*) FILTER (allowed.action IS NULL) AS n_bad_action,
       count(allowed.action) FILTER (user_id IS NOT NULL AND event_ts IS NOT NULL) AS n_valid,
       n_valid / n_rows AS valid_share
FROM ${timed_events} AS checked
LEFT JOIN allowed_actions AS allowed ON allowed.action = checked.action
GROUP BY year, month, day, hour
