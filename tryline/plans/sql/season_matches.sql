-- needs: labelled_matches, rescue_candidates
WITH kept AS (
  SELECT * FROM rescue_candidates c
  WHERE NOT EXISTS (SELECT 1 FROM labelled_matches l WHERE strftime(l.date, '%Y-%m-%d %H:%M:%S') || '|' || least(coalesce(l.home_team_id, 'None'), coalesce(l.away_team_id, 'None')) || '|' || greatest(coalesce(l.home_team_id, 'None'), coalesce(l.away_team_id, 'None')) = strftime(c.date, '%Y-%m-%d %H:%M:%S') || '|' || least(coalesce(c.home_team_id, 'None'), coalesce(c.away_team_id, 'None')) || '|' || greatest(coalesce(c.home_team_id, 'None'), coalesce(c.away_team_id, 'None')))
),
label AS (SELECT min(competition) AS competition FROM labelled_matches)
SELECT match_id, date, home_team_id, home_team, home_score, away_team_id, away_team, away_score, venue_id, competition_id, competition, season, kickoff_time FROM labelled_matches
UNION ALL
SELECT match_id, date, home_team_id, home_team, home_score, away_team_id, away_team, away_score,
       venue_id, '5e0d7a3c' AS competition_id, (SELECT competition FROM label) AS competition, season, kickoff_time
FROM kept
