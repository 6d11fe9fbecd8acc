-- needs: season_team_stats, season_player_stats
WITH t AS (SELECT match_id, team_id, max(tries) AS team_tries FROM season_team_stats WHERE tries IS NOT NULL GROUP BY match_id, team_id),
p AS (SELECT match_id, team_id, sum(tries) AS pt FROM season_player_stats GROUP BY match_id, team_id)
SELECT t.match_id, t.team_id, t.team_tries, coalesce(p.pt, 0.0) AS player_tries
FROM t LEFT JOIN p ON t.match_id = p.match_id AND t.team_id = p.team_id
WHERE t.team_tries <> coalesce(p.pt, 0.0)
