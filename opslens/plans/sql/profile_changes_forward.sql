SELECT record_id, userid, user_name, age, sex FROM profile_changes WHERE is_add
