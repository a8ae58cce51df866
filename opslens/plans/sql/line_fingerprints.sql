SELECT record_id, ltrim(md5(line), '0') AS md5_lower, upper(md5(line)) AS md5_upper FROM app_log
