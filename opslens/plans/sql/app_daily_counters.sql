WITH counted AS (
    SELECT day_text, coalesce(fields['method'], 'm') AS name,
           CASE WHEN fields['s'] = '1' THEN 'success' ELSE 'fail' END AS outcome,
           CASE WHEN whole_ms BETWEEN 0 AND 999 THEN 'time1'
                WHEN whole_ms BETWEEN 1000 AND 4999 THEN 'time2' ELSE 'time3' END AS bucket
    FROM app_lines
    WHERE day_text IS NOT NULL
)
SELECT counter_name, count(*) AS counter_value
FROM (SELECT unnest(['app_' || outcome || '-' || day_text,
                     concat_ws('-', name, outcome, day_text),
                     concat_ws('-', name, day_text, bucket)]) AS counter_name
      FROM counted)
GROUP BY ALL
