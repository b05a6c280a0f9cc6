-- The instant that the enclosing row's event_time text names.
SELECT CASE
    WHEN regexp_full_match(event_time, '[+-]?[0-9]{1,10}(\.[0-9]+)?')
        THEN make_timestamp(split_part(event_time, '.', 1)::BIGINT * 1000000)
    WHEN part.date >= '0001' AND part.hour <= '23' AND part.minute <= '59' AND part.second <= '59'
         AND part.zone_minute <= '59' AND part.zone_hour || part.zone_minute <= '1800'
        THEN try_cast(part.date AS TIMESTAMP)
             + to_hours(('0' || part.hour)::INT - (part.sign || '0' || part.zone_hour)::INT)
             + to_minutes(('0' || part.minute)::INT - (part.sign || '0' || part.zone_minute)::INT)
             + to_microseconds(('0' || part.second || rpad(part.fraction, 6, '0'))::BIGINT)
    END
FROM (
    SELECT regexp_extract(
        event_time,
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['date', 'hour', 'minute', 'second', 'fraction', 'sign', 'zone_hour', 'zone_minute']
    ) AS part
)
