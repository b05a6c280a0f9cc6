-- The stored facts with a zoneless UTC time, their page, amount and arrival date.
SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
       regexp_extract(page_url, '^[^?#]*') AS page,
       attrs['amount'] AS amount_text,
       CASE WHEN regexp_full_match(attrs['amount'], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
            THEN attrs['amount'] END::DECIMAL(12, 2) AS amount,
       make_date(year::INT, month::INT, day::INT) AS arrival_day
FROM stored_facts
