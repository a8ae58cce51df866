-- Every reader group with every shard of the API log, and the group's latest commit there.
SELECT consumer_group, shard, first_pos, last_pos, next_pos
FROM (SELECT DISTINCT consumer_group FROM offset_commits)
CROSS JOIN (SELECT shard, min(shard_pos) AS first_pos, max(shard_pos) AS last_pos
            FROM api_log GROUP BY shard)
LEFT JOIN latest_commits USING (consumer_group, shard)
