SELECT window_start, method, call_count, avg_time, fail_count, timeout_count FROM app_minutes
