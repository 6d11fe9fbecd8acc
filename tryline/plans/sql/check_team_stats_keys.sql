-- needs: season_team_stats
SELECT match_id, team_id, CAST(count(*) AS BIGINT) AS failures FROM season_team_stats
GROUP BY match_id, team_id HAVING count(*) > 1 OR match_id IS NULL OR team_id IS NULL
