-- needs: candidate_rows
SELECT match_id, date, home_team_id, home_team, home_score, away_team_id, away_team, away_score, venue_id, competition_id, competition, season, kickoff_time FROM candidate_rows WHERE competition_id = '5e0d7a3c'
