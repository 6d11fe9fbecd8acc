-- needs: season_participants
SELECT DISTINCT p AS player_id FROM (
  SELECT unnest(players) AS p FROM team_history
  WHERE team_id IN (SELECT team_id FROM season_participants)) t
WHERE p IS NOT NULL
