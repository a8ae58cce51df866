SELECT strftime(start_time, '%Y-%m-%d--%H') AS hour_folder, * FROM host_minutes
