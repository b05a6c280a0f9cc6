WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT session_id, user_id FROM stored_facts WHERE user_id != ''
), labels(user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM members
    UNION ALL
    SELECT neighbour.user_id, min(changed.group_id)
    FROM labels AS changed
    JOIN members AS own ON own.user_id = changed.user_id AND own.session_id != ''
    JOIN members AS neighbour ON neighbour.session_id = own.session_id
    JOIN recurring.labels AS known ON known.user_id = neighbour.user_id
    WHERE changed.group_id < known.group_id
    GROUP BY neighbour.user_id
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
