SELECT round_id, season, competition, round_type, CAST(d AS DATE) AS date_day,
       CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id
FROM ref_rounds, LATERAL (SELECT unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
WHERE start_date <= end_date
