SELECT team_id, match_id, to_json(players) AS squad,
       CAST(len(players) AS BIGINT) AS squad_size
FROM team_history
