-- needs: season_matches, squad_roster
SELECT player_id, name, team, team_id, team_vs, team_vs_id, position, match_id, competition, competition_id, want_team, want_teamvs, game_date,
       CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg,
       CASE WHEN isnan(height_cm) THEN NULL ELSE height_cm END AS height_cm,
       CASE WHEN isnan(carries) THEN NULL ELSE carries END AS carries,
       CASE WHEN isnan(carries_per_minute) THEN NULL ELSE carries_per_minute END AS carries_per_minute,
       CASE WHEN isnan(metres_carried) THEN NULL ELSE metres_carried END AS metres_carried,
       CASE WHEN isnan(meters_run) THEN NULL ELSE meters_run END AS meters_run,
       CASE WHEN isnan(runs) THEN NULL ELSE runs END AS runs,
       CASE WHEN isnan(line_breaks) THEN NULL ELSE line_breaks END AS line_breaks,
       CASE WHEN isnan(clean_breaks) THEN NULL ELSE clean_breaks END AS clean_breaks,
       CASE WHEN isnan(defenders_beaten) THEN NULL ELSE defenders_beaten END AS defenders_beaten,
       CASE WHEN isnan(offloads) THEN NULL ELSE offloads END AS offloads,
       CASE WHEN isnan(offload) THEN NULL ELSE offload END AS offload,
       CASE WHEN isnan(passes) THEN NULL ELSE passes END AS passes,
       CASE WHEN isnan(try_assists) THEN NULL ELSE try_assists END AS try_assists,
       CASE WHEN isnan(tries) THEN NULL ELSE tries END AS tries,
       CASE WHEN isnan(points) THEN NULL ELSE points END AS points,
       CASE WHEN isnan(kicks) THEN NULL ELSE kicks END AS kicks,
       CASE WHEN isnan(kicks_from_hand) THEN NULL ELSE kicks_from_hand END AS kicks_from_hand,
       CASE WHEN isnan(kick_percent_success) THEN NULL ELSE kick_percent_success END AS kick_percent_success,
       CASE WHEN isnan(conversion_goals) THEN NULL ELSE conversion_goals END AS conversion_goals,
       CASE WHEN isnan(penalty_goals) THEN NULL ELSE penalty_goals END AS penalty_goals,
       CASE WHEN isnan(drop_goals_converted) THEN NULL ELSE drop_goals_converted END AS drop_goals_converted,
       CASE WHEN isnan(tackles_made) THEN NULL ELSE tackles_made END AS tackles_made,
       CASE WHEN isnan(tackles_completed) THEN NULL ELSE tackles_completed END AS tackles_completed,
       CASE WHEN isnan(tackles_missed) THEN NULL ELSE tackles_missed END AS tackles_missed,
       CASE WHEN isnan(missed_tackles) THEN NULL ELSE missed_tackles END AS missed_tackles,
       CASE WHEN isnan(dominant_tackles) THEN NULL ELSE dominant_tackles END AS dominant_tackles,
       CASE WHEN isnan(total_tackles_per_minute) THEN NULL ELSE total_tackles_per_minute END AS total_tackles_per_minute,
       CASE WHEN isnan(tackles) THEN NULL ELSE tackles END AS tackles,
       CASE WHEN isnan(lineouts_won) THEN NULL ELSE lineouts_won END AS lineouts_won,
       CASE WHEN isnan(lineout_won_steal) THEN NULL ELSE lineout_won_steal END AS lineout_won_steal,
       CASE WHEN isnan(total_lineouts) THEN NULL ELSE total_lineouts END AS total_lineouts,
       CASE WHEN isnan(mauls_won) THEN NULL ELSE mauls_won END AS mauls_won,
       CASE WHEN isnan(rucks_won) THEN NULL ELSE rucks_won END AS rucks_won,
       CASE WHEN isnan(ruck_turnovers) THEN NULL ELSE ruck_turnovers END AS ruck_turnovers,
       CASE WHEN isnan(turnovers_won) THEN NULL ELSE turnovers_won END AS turnovers_won,
       CASE WHEN isnan(turnovers_lost) THEN NULL ELSE turnovers_lost END AS turnovers_lost,
       CASE WHEN isnan(turnovers_conceded) THEN NULL ELSE turnovers_conceded END AS turnovers_conceded,
       CASE WHEN isnan(turnover_knock_on) THEN NULL ELSE turnover_knock_on END AS turnover_knock_on,
       CASE WHEN isnan(penalties_conceded) THEN NULL ELSE penalties_conceded END AS penalties_conceded,
       CASE WHEN isnan(total_free_kicks_conceded) THEN NULL ELSE total_free_kicks_conceded END AS total_free_kicks_conceded,
       CASE WHEN isnan(red_cards) THEN NULL ELSE red_cards END AS red_cards,
       CASE WHEN isnan(yellow_cards) THEN NULL ELSE yellow_cards END AS yellow_cards,
       player_name
FROM player_history
WHERE match_id IN (SELECT match_id FROM season_matches)
  AND player_id IN (SELECT player_id FROM squad_roster)
