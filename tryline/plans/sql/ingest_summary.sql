-- needs: season_matches, rescue_candidates, season_team_stats, season_player_stats
SELECT
  (SELECT CAST(count(DISTINCT match_id) AS BIGINT) FROM match_registry WHERE date BETWEEN TIMESTAMP '2025-08-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00') AS candidates,
  (SELECT CAST(count(*) AS BIGINT) FROM season_matches) AS matches,
  (SELECT CAST(count(*) AS BIGINT) FROM season_matches
     WHERE match_id IN (SELECT match_id FROM rescue_candidates)) AS rescued,
  (SELECT CAST(count(*) AS BIGINT) FROM season_team_stats) AS team_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM season_player_stats) AS player_rows,
  (SELECT CAST(count(DISTINCT player_id) AS BIGINT) FROM season_player_stats) AS players,
  (SELECT min(date) FROM season_matches) AS first_date,
  (SELECT max(date) FROM season_matches) AS last_date
