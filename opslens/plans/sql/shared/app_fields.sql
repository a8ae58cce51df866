-- The winning value of each field of each application log entry, read from its first "t=".
WITH pieces AS (
    SELECT record_id, unnest(string_split(text, '&')) AS piece,
           generate_subscripts(string_split(text, '&'), 1) AS place
    FROM (SELECT record_id, substr(line, strpos(line, 't=')) AS text
          FROM app_log WHERE contains(line, 't='))
)
SELECT record_id, parts[1] AS name, arg_max(parts[-1], place) AS value
FROM (SELECT *, string_split(rtrim(piece, '='), '=') AS parts FROM pieces)
WHERE len(parts) <= 2 AND parts[1] <> ''
GROUP BY ALL
