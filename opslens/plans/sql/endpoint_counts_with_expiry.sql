WITH marked AS (
    SELECT record_id, arrived_at, endpoint,
           arrived_at >= lag(arrived_at) OVER (PARTITION BY endpoint ORDER BY arrived_at, record_id)
                         + INTERVAL 3 MINUTE AS has_expired
    FROM (SELECT *, concat_ws('-', w, c, m) AS endpoint FROM api_lines)
),
lives AS (
    SELECT *, count(*) FILTER (has_expired)
                  OVER (PARTITION BY endpoint ORDER BY arrived_at, record_id) AS life
    FROM marked
)
SELECT record_id, endpoint AS wcm,
       row_number() OVER (PARTITION BY endpoint, life ORDER BY arrived_at, record_id)
           AS running_count
FROM lives
