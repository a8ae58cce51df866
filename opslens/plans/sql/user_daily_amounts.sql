SELECT user_id, proctime::DATE::TIMESTAMP AS window_start, sum(amount)::BIGINT AS total_amount
FROM product_orders
GROUP BY ALL
