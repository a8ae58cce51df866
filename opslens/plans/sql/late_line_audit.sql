SELECT record_id, shard, event_time, watermark,
       date_diff('second', minute_start + INTERVAL 1 MINUTE, watermark) AS late_seconds
FROM api_lateness
WHERE is_late
