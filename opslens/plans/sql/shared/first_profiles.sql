-- The first row of each user in the dump.
SELECT * FROM user_profiles
WHERE userid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY row_id) = 1
