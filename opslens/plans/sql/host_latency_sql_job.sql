SELECT * FROM host_minutes
