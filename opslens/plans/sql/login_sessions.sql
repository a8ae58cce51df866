WITH paired AS (
    SELECT *, CASE WHEN lead(visit_url) OVER by_time = '/online/logout'
                   THEN lead(visit_time) OVER by_time END AS logout_time
    FROM (SELECT DISTINCT tid, uid, visit_time, visit_url FROM visits)
    WINDOW by_time AS (PARTITION BY tid, uid ORDER BY visit_time, visit_url = '/online/logout')
)
SELECT tid, uid, visit_time AS login_time, logout_time,
       date_diff('second', visit_time, logout_time) AS duration_s
FROM paired
WHERE visit_url = '/online/loginTob'
