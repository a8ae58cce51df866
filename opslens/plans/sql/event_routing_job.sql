SELECT record_id, out_topic,
       strftime(arrived_at, '%Y-%m-%d %H:%M:%S') || chr(9)
           || coalesce(array_to_string(items[1:len(names)], chr(9)), '') AS payload
FROM envelopes
WHERE reason IS NULL
