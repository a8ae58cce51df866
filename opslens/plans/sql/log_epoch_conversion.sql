SELECT record_id, epoch_ms(utc_time) // 1000 AS epoch_s, epoch_ms(utc_time) AS epoch_ms, utc_time,
       floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1000)::BIGINT AS delay_ms
FROM (SELECT *, event_time - INTERVAL 8 HOUR AS utc_time FROM app_lines)
WHERE event_time IS NOT NULL
