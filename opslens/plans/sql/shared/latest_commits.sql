-- Each reader group's latest commit per shard.
SELECT consumer_group, shard, next_pos FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY consumer_group, shard
                           ORDER BY committed_at DESC, commit_id DESC) = 1
