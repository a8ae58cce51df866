SELECT order_id, record_id, user_id, order_time, price
FROM usable_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, record_id) = 1
