-- needs: season_matches
SELECT * FROM season_matches
