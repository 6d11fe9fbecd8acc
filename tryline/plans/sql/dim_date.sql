-- needs: round_days
WITH days AS (
  SELECT CAST(d AS DATE) AS date_day
  FROM (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY)) AS d) g
)
SELECT CAST(strftime(days.date_day, '%Y%m%d') AS BIGINT) AS date_id, days.date_day,
       CAST(year(days.date_day) AS BIGINT) AS year, CAST(quarter(days.date_day) AS BIGINT) AS quarter,
       CAST(month(days.date_day) AS BIGINT) AS month, monthname(days.date_day) AS month_name,
       CAST(strftime(days.date_day, '%U') AS BIGINT) AS week_of_year,
       CAST(dayofweek(days.date_day) + 1 AS BIGINT) AS day_of_week, dayname(days.date_day) AS day_name,
       dayofweek(days.date_day) IN (0, 6) AS is_weekend,
       r.round_id, r.season, r.competition, r.round_type
FROM days LEFT JOIN round_days r ON days.date_day = r.date_day
