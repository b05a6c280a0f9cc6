WITH repaired AS (
    SELECT user_id, session_id,
           CASE WHEN regexp_full_match(event_time, '[0-9]{13}')
                THEN make_timestamp(event_time::BIGINT * 1000) ELSE received.event_ts END AS event_ts,
           translate(
               trim(received.action, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS action,
           CASE WHEN user_id IS NULL THEN 'null_user'
                WHEN received.event_ts IS NULL THEN 'bad_time'
                WHEN received.action IS NULL OR received.action NOT IN (FROM allowed_actions)
                    THEN 'bad_action'
           END AS reason_before
    FROM ${timed_events} AS received
)
SELECT *,
       CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN event_ts IS NULL THEN 'bad_time'
            WHEN action IS NULL OR action NOT IN (FROM allowed_actions) THEN 'bad_action'
       END AS reason_after
FROM repaired
WHERE reason_before IS NOT NULL
