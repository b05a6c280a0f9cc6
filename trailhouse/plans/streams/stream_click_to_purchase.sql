WITH steps AS ${timed_events}
SELECT session_id, purchase.click_id AS purchase_id, purchase.event_ts AS purchase_time,
       click.click_id, click.event_ts AS click_time
FROM steps AS purchase JOIN steps AS click USING (session_id)
WHERE purchase.action = 'purchase' AND click.action = 'click'
  AND click.event_ts BETWEEN purchase.event_ts - INTERVAL 30 MINUTE AND purchase.event_ts
