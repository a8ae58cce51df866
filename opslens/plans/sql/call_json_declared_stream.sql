SELECT * FROM json_calls
