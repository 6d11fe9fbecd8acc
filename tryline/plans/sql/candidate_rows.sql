-- First file rows of in-window registry matches, dated by the registry.
SELECT d.match_id, r.date, d.home_team_id, d.home_team,
       CASE WHEN isnan(d.home_score) THEN NULL ELSE d.home_score END AS home_score,
       d.away_team_id, d.away_team,
       CASE WHEN isnan(d.away_score) THEN NULL ELSE d.away_score END AS away_score,
       d.venue_id, d.competition_id, d.competition, d.season, d.kickoff_time,
       d.date AS file_date
FROM match_details d
JOIN (SELECT DISTINCT match_id, date FROM match_registry
      WHERE date BETWEEN TIMESTAMP '2025-08-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00') r
  ON d.match_id = r.match_id
WHERE d.file_row = 0
