-- The lines of season figures that have nine well-formed columns.
SELECT source_file, pieces[1] AS season, pieces[2] AS player, pieces[3] AS play_num,
       pieces[4]::INT AS first_court, numbers[1]::DOUBLE AS minutes, numbers[2]::DOUBLE AS assists,
       numbers[3]::DOUBLE AS steals, numbers[4]::DOUBLE AS blocks, numbers[5]::DOUBLE AS scores
FROM (SELECT source_file, string_split(line, ',') AS pieces,
             [regexp_extract(piece, '^[ \t\r\n]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\r\n]*$', 1)
              FOR piece IN pieces[5:9]] AS numbers
      FROM score_lines)
WHERE len(pieces) >= 9 AND NOT list_contains(numbers, '')
  AND regexp_full_match(pieces[4], '[+-]?[0-9]+') AND TRY_CAST(pieces[4] AS INT) IS NOT NULL
