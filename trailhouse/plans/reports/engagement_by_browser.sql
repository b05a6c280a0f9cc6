SELECT year, month, day,
       users.user_id IS NOT NULL AS matched,
       regexp_extract(user_agent, '^[^/]*') AS browser,
       count(*) AS n_events,
       count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'purchase') AS purchases,
       count(DISTINCT facts.user_id) AS n_users
FROM stored_facts AS facts LEFT JOIN stored_users AS users USING (user_id, year, month, day)
GROUP BY ALL
