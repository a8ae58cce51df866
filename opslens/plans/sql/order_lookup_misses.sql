SELECT user_id, count(*) AS order_count, count(DISTINCT window_end) AS window_count,
       min(order_time) AS first_order_time, max(order_time) AS last_order_time
FROM usable_orders ANTI JOIN user_profiles ON userid = user_id
GROUP BY user_id
