-- needs: labelled_matches, rescue_candidates
SELECT c.match_id, min(l.match_id) AS shadowed_by, c.date
FROM rescue_candidates c
JOIN labelled_matches l ON strftime(c.date, '%Y-%m-%d %H:%M:%S') || '|' || least(coalesce(c.home_team_id, 'None'), coalesce(c.away_team_id, 'None')) || '|' || greatest(coalesce(c.home_team_id, 'None'), coalesce(c.away_team_id, 'None')) = strftime(l.date, '%Y-%m-%d %H:%M:%S') || '|' || least(coalesce(l.home_team_id, 'None'), coalesce(l.away_team_id, 'None')) || '|' || greatest(coalesce(l.home_team_id, 'None'), coalesce(l.away_team_id, 'None'))
GROUP BY c.match_id, c.date
