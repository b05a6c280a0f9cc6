-- The click_id of the enclosing row.
SELECT sha256(concat_ws(
    '::', user_id, session_id,
    strftime(event_ts, '%Y-%m-%d %H:%M:%S') || rtrim(strftime(event_ts, '.%f'), '.0'),
    action, page_url
))
