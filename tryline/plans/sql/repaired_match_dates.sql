-- needs: season_matches, candidate_rows
WITH p AS (
  SELECT s.match_id, c.file_date, s.date AS registry_date,
         coalesce(try_strptime(c.file_date, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(c.file_date, '%Y-%m-%dT%H:%M:%S'),
                  CASE WHEN length(c.file_date) = 8 THEN try_strptime(c.file_date, '%Y%m%d') END) AS parsed
  FROM season_matches s JOIN candidate_rows c ON s.match_id = c.match_id
)
SELECT match_id, file_date, registry_date,
       CAST(date_diff('day', CAST(parsed AS DATE), CAST(registry_date AS DATE)) AS BIGINT) AS day_shift
FROM p WHERE parsed IS NULL OR parsed <> registry_date
