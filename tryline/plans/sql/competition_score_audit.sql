-- needs: registry_first_rows
WITH th AS (
  SELECT match_id, team_id, CASE WHEN isnan(tries) THEN NULL ELSE tries END AS tries,
         CASE WHEN isnan(conversions) THEN NULL ELSE conversions END AS conversions,
         CASE WHEN isnan(penalty_goals) THEN NULL ELSE penalty_goals END AS penalty_goals,
         CASE WHEN isnan(drop_goals) THEN NULL ELSE drop_goals END AS drop_goals
  FROM team_history),
d AS (SELECT match_id, team_id,
        min(CASE WHEN tries IS NULL THEN NULL ELSE 5 * tries + 2 * coalesce(conversions, 0) + 3 * coalesce(penalty_goals, 0) + 3 * coalesce(drop_goals, 0) END) AS d
      FROM th GROUP BY match_id, team_id),
m AS (
  SELECT r.match_id, r.competition_id,
         CASE WHEN isnan(r.home_score) THEN NULL ELSE r.home_score END AS rh,
         CASE WHEN isnan(r.away_score) THEN NULL ELSE r.away_score END AS ra,
         h.d AS dh, a.d AS da
  FROM registry_first_rows r
  LEFT JOIN d h ON h.match_id = r.match_id AND h.team_id = r.home_team_id
  LEFT JOIN d a ON a.match_id = r.match_id AND a.team_id = r.away_team_id)
SELECT competition_id, CAST(count(*) AS BIGINT) AS matches,
  CAST(count_if(dh IS NOT NULL AND da IS NOT NULL) AS BIGINT) AS both_stats,
  CAST(count_if(dh IS NOT NULL AND da IS NOT NULL AND coalesce(rh <> dh OR ra <> da, false)) AS BIGINT) AS mismatched,
  CAST(count_if(dh IS NOT NULL AND da IS NOT NULL AND coalesce(rh = da AND ra = dh AND rh <> ra, false)) AS BIGINT) AS exchanged
FROM m GROUP BY competition_id
