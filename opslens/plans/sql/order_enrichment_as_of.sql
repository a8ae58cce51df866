WITH versions AS (
    SELECT userid, user_name, age, sex, 'change' AS origin, arrived_at AS valid_from,
           record_id AS version_id
    FROM profile_changes
    WHERE is_add
    UNION ALL
    SELECT userid, user_name, age, sex, 'dump', '-infinity'::TIMESTAMP, row_id FROM first_profiles
)
SELECT record_id, user_id, order_id, user_name, coalesce(age, 0) AS age, sex, origin
FROM usable_orders JOIN versions ON userid = user_id AND valid_from <= arrived_at
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY valid_from DESC, version_id DESC) = 1
