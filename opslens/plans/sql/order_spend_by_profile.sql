SELECT (epoch_ms(order_time) + INTERVAL 8 HOUR)::DATE AS order_day, sex,
       (floor(coalesce(age, 0) / 10) * 10)::INT AS age_band,
       count(*) AS order_count, count(DISTINCT user_id) AS buyer_count,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS spend,
       count(*) FILTER (amount IS NULL) AS unpriced_count
FROM (SELECT *, CASE WHEN regexp_full_match(price, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
                     THEN price::DECIMAL(18, 2) END AS amount
      FROM usable_orders)
JOIN first_profiles ON userid = user_id
GROUP BY ALL
