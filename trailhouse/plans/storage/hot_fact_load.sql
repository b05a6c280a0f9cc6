SELECT click_id, event_time, user_id, session_id, action, page_url, amount_text,
       cardinality(attrs)::INT AS n_attrs
FROM ${utc_facts}
WHERE arrival_day BETWEEN DATE '2025-09-06' AND DATE '2025-10-05'
  AND length(click_id) <= 128
  AND greatest(length(page_url), 0) <= 2048
  AND greatest(length(user_id), length(session_id), length(action), 0) <= 64
