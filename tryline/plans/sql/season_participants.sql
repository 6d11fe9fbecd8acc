-- needs: season_matches
SELECT DISTINCT team_id FROM (
  SELECT home_team_id AS team_id FROM season_matches
  UNION ALL SELECT away_team_id FROM season_matches) t
WHERE team_id IS NOT NULL
