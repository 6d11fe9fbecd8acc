SELECT player_id, game_date, CAST(count(DISTINCT team_id) AS BIGINT) AS teams,
  CAST(count(DISTINCT match_id) AS BIGINT) AS matches
FROM player_history WHERE game_date IS NOT NULL AND team_id IS NOT NULL
GROUP BY player_id, game_date HAVING count(DISTINCT team_id) >= 2
