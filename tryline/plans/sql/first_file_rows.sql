SELECT * FROM match_details WHERE file_row = 0
