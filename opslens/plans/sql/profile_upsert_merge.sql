WITH changed AS (
    SELECT userid, user_name, age, sex, 'change' AS origin
    FROM profile_changes
    WHERE is_add AND userid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY arrived_at DESC, record_id DESC) = 1
)
SELECT * FROM changed
UNION ALL
SELECT userid, user_name, age, sex, 'dump' FROM first_profiles ANTI JOIN changed USING (userid)
