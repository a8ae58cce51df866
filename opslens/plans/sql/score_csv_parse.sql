SELECT * FROM valid_scores
