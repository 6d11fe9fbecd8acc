WITH r AS (SELECT * FROM player_history WHERE team_id IS NOT NULL),
l AS (SELECT player_id, team_id, team, row_number() OVER (PARTITION BY player_id, team_id ORDER BY count(*) DESC, team ASC) AS rk
      FROM r WHERE team IS NOT NULL GROUP BY player_id, team_id, team)
SELECT a.player_id, a.team_id, CAST(count(*) AS BIGINT) AS appearances, min(a.game_date) AS first_game, max(a.game_date) AS last_game,
       any_value(l.team) AS team
FROM r a LEFT JOIN l ON a.player_id = l.player_id AND a.team_id = l.team_id AND l.rk = 1
GROUP BY a.player_id, a.team_id
