-- Each announced object key with the times of its first and last announcement.
SELECT object_key,
       make_timestamp(epoch_us(min(notice_time))) AS announced_at,
       make_timestamp(epoch_us(max(notice_time))) AS changed_at
FROM object_notices
WHERE bucket_name = 'site-raw' AND event_name IN ('PutObject', 'CompleteMultipartUpload')
GROUP BY object_key
