-- Each launch with its zoneless UTC time and the hour that it names; null for a usage error.
SELECT request_id,
       make_timestamp(epoch_us(requested_at)) AS requested_at,
       CASE WHEN regexp_full_match(to_json(args), '\["\d{4}"(,"\d\d"){3}\]') AND args[1] > '0000'
            THEN try_strptime(array_to_string(args, ' '), '%Y %m %d %H') END AS arrival_hour
FROM run_requests
