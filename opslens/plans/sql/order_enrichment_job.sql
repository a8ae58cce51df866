SELECT user_id, user_name, coalesce(age, 0) AS age, sex, order_id, price, order_time
FROM usable_orders JOIN first_profiles ON userid = user_id
WHERE window_end <= (SELECT max(order_time) FROM usable_orders)
QUALIFY row_number() OVER (PARTITION BY user_id, window_end
                           ORDER BY order_time DESC, arrived_at, record_id) = 1
