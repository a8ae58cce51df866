-- The call records that are JSON objects.
SELECT record_id, doc ->> 'm' AS m, doc ->> 'ip' AS ip, doc ->> 'logId' AS log_id,
       doc ->> 'status' AS status, doc ->> 'ts' AS ts,
       CASE WHEN length(ts) = 19 AND TRY_CAST(ts AS TIMESTAMP)::VARCHAR = ts
            THEN TRY_CAST(ts AS TIMESTAMP) END AS event_time,
       arrived_at AS proc_time
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM call_json)
WHERE json_type(doc) = 'OBJECT'
