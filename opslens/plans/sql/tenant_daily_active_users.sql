SELECT visit_time::DATE AS visit_day, tid, count(DISTINCT uid) AS active_users,
       count(DISTINCT uid) FILTER (first_time::DATE = visit_time::DATE) AS new_users,
       count(*) FILTER (visit_url = '/online/loginTob') AS login_count,
       count(*) FILTER (visit_url = '/online/logout') AS logout_count
FROM (SELECT *, min(visit_time) OVER (PARTITION BY tid, uid) AS first_time FROM visits)
GROUP BY 1, 2
