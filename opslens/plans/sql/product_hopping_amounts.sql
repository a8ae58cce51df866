SELECT product, window_start, window_start + INTERVAL 24 HOUR AS window_end,
       sum(amount)::BIGINT AS total_amount
FROM (SELECT *, date_trunc('hour', rowtime) - to_hours(unnest(range(24))) AS window_start
      FROM product_orders
      WHERE rowtime IS NOT NULL)
GROUP BY ALL
