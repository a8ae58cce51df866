SELECT user_id, seq_no, order_id, (sum(amount) OVER so_far)::BIGINT AS running_sum,
       min(amount) OVER so_far AS running_min, max(amount) OVER so_far AS running_max
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY proctime, order_id) AS seq_no
      FROM product_orders)
WINDOW so_far AS (PARTITION BY user_id ORDER BY seq_no)
