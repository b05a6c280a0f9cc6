WITH incoming AS MATERIALIZED (
    SELECT year, month, day, click_id FROM ${timed_events}
), stored AS (
    SELECT year, month, day, click_id FROM stored_facts SEMI JOIN incoming USING (year, month, day)
), fates AS (
    SELECT *, 'kept' AS fate FROM (FROM stored INTERSECT ALL FROM incoming)
    UNION ALL
    SELECT *, 'added' FROM (FROM incoming EXCEPT ALL FROM stored)
    UNION ALL
    SELECT *, 'lost' FROM (FROM stored EXCEPT ALL FROM incoming)
)
SELECT year, month, day,
       count(*) FILTER (fate = 'kept') AS n_kept,
       count(*) FILTER (fate = 'added') AS n_added,
       count(*) FILTER (fate = 'lost') AS n_lost
FROM fates
GROUP BY year, month, day
