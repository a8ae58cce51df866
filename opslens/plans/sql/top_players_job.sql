SELECT (row_number() OVER (ORDER BY count(*) DESC, player))::INT AS place, player,
       count(*) AS season_count
FROM valid_scores
GROUP BY player
QUALIFY place <= 3
