SELECT record_id, user_id, order_id, price, order_time, epoch_ms(order_time) AS order_utc, problem
FROM decoded_orders
