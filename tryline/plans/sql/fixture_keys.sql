-- needs: candidate_rows
WITH k AS (SELECT match_id, strftime(date, '%Y-%m-%d %H:%M:%S') || '|' || least(coalesce(home_team_id, 'None'), coalesce(away_team_id, 'None')) || '|' || greatest(coalesce(home_team_id, 'None'), coalesce(away_team_id, 'None')) AS fixture FROM candidate_rows)
SELECT match_id, fixture, count(*) OVER (PARTITION BY fixture) AS fixture_size FROM k
