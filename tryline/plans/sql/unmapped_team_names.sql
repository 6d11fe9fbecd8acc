-- needs: season_matches
SELECT team_name, CAST(count(*) AS BIGINT) AS occurrences FROM (
  SELECT home_team AS team_name FROM season_matches UNION ALL SELECT away_team FROM season_matches) t
WHERE team_name IS NOT NULL
  AND team_name NOT IN (SELECT source_team_name FROM ref_team_name_mapping)
GROUP BY team_name
