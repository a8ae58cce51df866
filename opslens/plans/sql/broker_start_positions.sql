SELECT consumer_group, shard, coalesce(chosen, next_pos, first_pos) AS start_pos,
       CASE WHEN chosen IS NOT NULL THEN 'specific' WHEN next_pos IS NOT NULL THEN 'commit'
            ELSE 'earliest' END AS origin,
       start_pos BETWEEN first_pos AND last_pos + 1 AS in_range
FROM (SELECT *, CASE shard WHEN 0 THEN 42 WHEN 1 THEN 300 END AS chosen FROM group_shards)
