SELECT strftime(arrived_at, '%Y-%m-%d--%H') AS hour_folder,
       regexp_replace(line, '[\r\n]', ' ', 'g') AS line
FROM app_log
WHERE regexp_matches(line, '[^ \t\r\n]')
