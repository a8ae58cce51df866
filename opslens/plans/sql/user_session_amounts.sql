WITH marked AS (
    SELECT *, rowtime > lag(rowtime) OVER (PARTITION BY user_id ORDER BY rowtime) + INTERVAL 12 HOUR
                  AS starts_session
    FROM product_orders
    WHERE rowtime IS NOT NULL
)
SELECT user_id, min(rowtime) AS session_start,
       max(rowtime) + INTERVAL 12 HOUR - INTERVAL 1 MILLISECOND AS session_rowtime,
       sum(amount)::BIGINT AS total_amount
FROM (SELECT *, count(*) FILTER (starts_session) OVER (PARTITION BY user_id ORDER BY rowtime)
                    AS session_no
      FROM marked)
GROUP BY user_id, session_no
