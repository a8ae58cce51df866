-- The winning value of each field of each API log entry.
WITH pieces AS (
    SELECT record_id, unnest(string_split(line, '&')) AS piece,
           generate_subscripts(string_split(line, '&'), 1) AS place
    FROM api_log
    WHERE contains(line, 't=')
)
SELECT record_id, parts[1] AS name, arg_max(parts[-1], place) AS value
FROM (SELECT *, string_split(rtrim(piece, '='), '=') AS parts FROM pieces)
WHERE len(parts) <= 2 AND parts[1] <> ''
GROUP BY ALL
