SELECT record_id, order_time, max_before, max_before - order_time AS behind_ms,
       window_end <= max_before AS is_dropped
FROM (SELECT *, max(order_time) OVER (ORDER BY arrived_at, record_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    AS max_before
      FROM usable_orders)
WHERE order_time < max_before
