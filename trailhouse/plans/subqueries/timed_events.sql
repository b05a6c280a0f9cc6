-- The raw events with their instant, id, amount and arrival hour.
SELECT *,
       ${id_from_fields} AS click_id,
       attributes['amount'] AS amount_text,
       CASE WHEN regexp_full_match(attributes['amount'], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
            THEN attributes['amount'] END::DECIMAL(12, 2) AS amount,
       make_timestamp(year::INT, month::INT, day::INT, hour::INT, 0, 0) AS arrival_hour
FROM (SELECT *, ${time_from_text} AS event_ts FROM raw_events)
