-- Every order message decoded, with the problem that makes it unusable.
SELECT record_id, arrived_at, doc ->> 'userId' AS user_id, doc ->> 'orderId' AS order_id,
       doc ->> 'price' AS price,
       CASE WHEN regexp_full_match(doc ->> 'orderTime', '[0-9]{1,13}')
            THEN (doc ->> 'orderTime')::BIGINT END AS order_time,
       (order_time // 600000 + 1) * 600000 AS window_end,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN order_time IS NULL THEN 'bad_time' END AS problem
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM order_messages)
