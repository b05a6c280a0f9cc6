SELECT click_id, facts.user_id, event_time, known_at, user_agent, ip
FROM (SELECT *, row_number() OVER () AS fact_no FROM ${utc_facts}) AS facts
LEFT JOIN (SELECT *, make_timestamp(epoch_us(last_seen)) AS known_at FROM stored_users) AS users
    ON users.user_id = facts.user_id AND known_at <= event_time
QUALIFY row_number() OVER (
    PARTITION BY fact_no ORDER BY known_at DESC, users.year DESC, users.month DESC, users.day DESC
) = 1
