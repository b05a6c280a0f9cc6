WITH touches AS (
    SELECT user_id AS touched_user, event_time AS touched_at, attrs['campaign'] AS campaign
    FROM ${utc_facts}
    WHERE attrs['campaign'] IS NOT NULL
)
SELECT click_id, user_id, event_time, amount,
       first(campaign ORDER BY touched_at, campaign) AS first_campaign,
       last(campaign ORDER BY touched_at, campaign) AS last_campaign,
       max(touched_at) AS last_touch_time
FROM ${known_purchases}
LEFT JOIN touches
    ON touched_user = user_id AND touched_at BETWEEN event_time - INTERVAL 7 DAY AND event_time
GROUP BY ALL
