WITH placed AS (
    SELECT shard, shard_pos, next_pos,
           max(shard_pos) FILTER (arrived_at < TIMESTAMP '2024-03-01') OVER (PARTITION BY shard)
               AS last_before
    FROM api_log
    LEFT JOIN (SELECT * FROM latest_commits WHERE consumer_group = 'archiver') USING (shard)
),
tried AS (
    SELECT shard, shard_pos,
           unnest(['earliest', 'latest', 'group-offsets', 'specific-offsets']) AS start_mode,
           unnest([NULL, last_before + 1, next_pos,
                   CASE shard WHEN 0 THEN 42 WHEN 1 THEN 300 ELSE next_pos END]) AS start_pos
    FROM placed
)
SELECT start_mode, shard, count(delivered) AS record_count, min(delivered) AS first_pos,
       max(delivered) AS last_pos
FROM (SELECT *, CASE WHEN start_pos IS NULL OR shard_pos >= start_pos THEN shard_pos END
                    AS delivered
      FROM tried)
GROUP BY ALL
