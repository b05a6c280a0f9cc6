WITH events AS (
    SELECT *, attrs['campaign'] AS campaign, attrs['referrer'] AS referrer,
           row_number() OVER (PARTITION BY session_id, click_id, action, amount) = 1 AS is_original
    FROM ${utc_facts}
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
), sessions AS (
    SELECT first([campaign, referrer] ORDER BY event_time, campaign NULLS FIRST, referrer NULLS FIRST)
               FILTER (campaign IS NOT NULL OR referrer IS NOT NULL) AS source,
           count(DISTINCT event_time) = 1 AS bounced,
           bool_or(action = 'purchase') AS purchased,
           sum(amount) FILTER (action = 'purchase' AND is_original) AS spent
    FROM events
    GROUP BY session_id
)
SELECT source[1] AS campaign, source[2] AS referrer,
       count(*) AS n_sessions,
       count(*) FILTER (bounced) AS n_bounced,
       count(*) FILTER (purchased) AS n_purchased,
       coalesce(sum(spent), 0)::DECIMAL(22, 2) AS revenue,
       n_purchased / n_sessions AS conversion
FROM sessions
GROUP BY source
