-- needs: squad_roster
SELECT player_id FROM squad_roster
WHERE player_id NOT IN (SELECT player_id FROM player_history)
