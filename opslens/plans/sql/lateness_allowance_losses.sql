SELECT shard, allowance_s, count(*) AS line_count,
       count(*) FILTER (minute_start + to_seconds(60 + allowance_s) <= newest_time) AS late_count
FROM (SELECT shard, minute_start, watermark + INTERVAL 5 SECOND AS newest_time,
             unnest([0, 5, 30, 300, 3600]) AS allowance_s
      FROM api_lateness)
GROUP BY ALL
