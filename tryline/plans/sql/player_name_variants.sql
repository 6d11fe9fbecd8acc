SELECT player_id, CAST(count(DISTINCT name) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS appearances
FROM player_history GROUP BY player_id HAVING count(DISTINCT name) >= 2
