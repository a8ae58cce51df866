WITH RECURSIVE links AS (
    SELECT DISTINCT fields['f'] AS caller, fields['w'] AS callee
    FROM api_lines
    WHERE caller IS NOT NULL AND callee IS NOT NULL
),
chains(failed_service, dependent, hops) AS (
    SELECT DISTINCT w, w, 0
    FROM api_lines
    WHERE fields['w'] IS NOT NULL AND is_fail AND fields['err_no'] = '500'
    UNION
    SELECT failed_service, caller, hops + 1
    FROM chains JOIN links ON callee = dependent
    WHERE hops < (SELECT count(DISTINCT caller) FROM links)
)
SELECT failed_service, dependent, min(hops) AS hops
FROM chains
WHERE dependent <> failed_service
GROUP BY ALL
