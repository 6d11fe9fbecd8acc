-- needs: season_matches
SELECT 'unique_match_id' AS "check", match_id AS value, CAST(count(*) AS BIGINT) AS failures
FROM season_matches WHERE match_id IS NOT NULL GROUP BY match_id HAVING count(*) > 1
UNION ALL
SELECT * FROM (
  SELECT 'not_null_match_id' AS "check", CAST(NULL AS VARCHAR) AS value, CAST(count_if(match_id IS NULL) AS BIGINT) AS failures FROM season_matches
  UNION ALL SELECT 'not_null_date', NULL, CAST(count_if(date IS NULL) AS BIGINT) FROM season_matches
  UNION ALL SELECT 'not_null_home_team', NULL, CAST(count_if(home_team IS NULL) AS BIGINT) FROM season_matches
  UNION ALL SELECT 'not_null_away_team', NULL, CAST(count_if(away_team IS NULL) AS BIGINT) FROM season_matches
) n WHERE n.failures > 0
