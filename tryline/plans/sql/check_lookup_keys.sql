SELECT 'not_null' AS "check", 'ref_position.position_id' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_position WHERE position_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_position.position' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_position WHERE position IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_position.position_description' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_position WHERE position_description IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_position.position_group' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_position WHERE position_group IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_position.position_unit' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_position WHERE position_unit IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unique', 'ref_position.position_id', CAST(position_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM ref_position WHERE position_id IS NOT NULL GROUP BY position_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null' AS "check", 'ref_stadium.stadium_id' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_stadium WHERE stadium_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_stadium.club_name' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_stadium WHERE club_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_stadium.stadium_name' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_stadium WHERE stadium_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_stadium.venue_type' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_stadium WHERE venue_type IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unique', 'ref_stadium.stadium_id', CAST(stadium_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM ref_stadium WHERE stadium_id IS NOT NULL GROUP BY stadium_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null' AS "check", 'ref_team.team_id' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_team WHERE team_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_team.team_name' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_team WHERE team_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unique', 'ref_team.team_id', CAST(team_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM ref_team WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null' AS "check", 'ref_team_name_mapping.source_team_name' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_team_name_mapping WHERE source_team_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_team_name_mapping.team_id' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_team_name_mapping WHERE team_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unique', 'ref_team_name_mapping.source_team_name', CAST(source_team_name AS VARCHAR), CAST(count(*) AS BIGINT) FROM ref_team_name_mapping WHERE source_team_name IS NOT NULL GROUP BY source_team_name HAVING count(*) > 1
UNION ALL
SELECT 'not_null' AS "check", 'ref_venue_team_mapping.venue_id' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_venue_team_mapping WHERE venue_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_venue_team_mapping.team_id' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_venue_team_mapping WHERE team_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unique', 'ref_venue_team_mapping.venue_id', CAST(venue_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM ref_venue_team_mapping WHERE venue_id IS NOT NULL GROUP BY venue_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null' AS "check", 'ref_match_home_team_override.match_id' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_match_home_team_override WHERE match_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_match_home_team_override.team_id' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_match_home_team_override WHERE team_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unique', 'ref_match_home_team_override.match_id', CAST(match_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM ref_match_home_team_override WHERE match_id IS NOT NULL GROUP BY match_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null' AS "check", 'ref_rounds.round_id' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_rounds WHERE round_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_rounds.season' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_rounds WHERE season IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_rounds.competition' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_rounds WHERE competition IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_rounds.round_type' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_rounds WHERE round_type IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_rounds.start_date' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_rounds WHERE start_date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null' AS "check", 'ref_rounds.end_date' AS "column", CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS failures FROM ref_rounds WHERE end_date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unique', 'ref_rounds.round_id', CAST(round_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM ref_rounds WHERE round_id IS NOT NULL GROUP BY round_id HAVING count(*) > 1
