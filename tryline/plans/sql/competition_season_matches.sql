-- needs: registry_first_rows
SELECT competition_id, CAST(year(reg_date) AS BIGINT) AS year, CAST(count(*) AS BIGINT) AS matches,
  CAST(count_if(home_score IS NOT NULL AND NOT isnan(home_score) AND away_score IS NOT NULL AND NOT isnan(away_score)) AS BIGINT) AS with_scores,
  min(reg_date) AS first_date, max(reg_date) AS last_date
FROM registry_first_rows GROUP BY competition_id, year(reg_date)
