SELECT click_id, event_ts AS event_time, user_id, session_id, action, page_url, amount_text,
       cardinality(attributes)::INT AS n_attrs, year, month, day
FROM ${timed_events}
