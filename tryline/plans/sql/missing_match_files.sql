SELECT DISTINCT match_id FROM match_registry
WHERE date BETWEEN TIMESTAMP '2025-08-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
  AND match_id NOT IN (SELECT match_id FROM match_details)
