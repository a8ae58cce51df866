SELECT record_id, business_unit, version, arrived_at AS created_at, integers['tid'] AS tid,
       integers['uid'] AS uid, times['visit_time'] AS visit_time, texts['page'] AS page,
       integers['stay_ms'] AS stay_ms, texts['referrer'] AS referrer
FROM typed_envelopes
WHERE reason IS NULL AND protocol_name = 'page_view'
