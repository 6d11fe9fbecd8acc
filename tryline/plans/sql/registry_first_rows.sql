SELECT d.*, r.date AS reg_date FROM match_details d
JOIN (SELECT DISTINCT match_id, date FROM match_registry) r ON d.match_id = r.match_id
WHERE d.file_row = 0
