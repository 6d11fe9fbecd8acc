-- Team and player rows stacked by column name.
SELECT team_id, match_id, to_json(players) AS players, tries, penalty_tries, conversions, penalty_goals, drop_goals, red_cards, yellow_cards, entries_22m, conversion_22m, line_breaks, carries, kicks, post_contact_metres, dominant_tackles, tackles_made, tackles_missed, turnovers_won, tackle_turnover, tackle_offload_allowed, ruck_speed_0_3_pct, ruck_speed_3_6_pct, ruck_speed_6_plus_pct, rucks_won, clean_breaks, lineouts_won, passes, penalties_conceded, possession, total_scrums, scrums_won, tackles, total_lineouts, metres_carried, try_assists, turnovers, offloads, 'team' AS entity, CAST(NULL AS VARCHAR) AS player_id, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS player_name, CAST(NULL AS VARCHAR) AS team, CAST(NULL AS VARCHAR) AS team_vs, CAST(NULL AS VARCHAR) AS team_vs_id, CAST(NULL AS VARCHAR) AS position, CAST(NULL AS VARCHAR) AS competition, CAST(NULL AS VARCHAR) AS competition_id, CAST(NULL AS VARCHAR) AS want_team, CAST(NULL AS VARCHAR) AS want_teamvs, CAST(NULL AS BIGINT) AS game_date, CAST(NULL AS DOUBLE) AS weight_kg, CAST(NULL AS DOUBLE) AS height_cm, CAST(NULL AS DOUBLE) AS carries_per_minute, CAST(NULL AS DOUBLE) AS meters_run, CAST(NULL AS DOUBLE) AS runs, CAST(NULL AS DOUBLE) AS defenders_beaten, CAST(NULL AS DOUBLE) AS offload, CAST(NULL AS DOUBLE) AS points, CAST(NULL AS DOUBLE) AS kicks_from_hand, CAST(NULL AS DOUBLE) AS kick_percent_success, CAST(NULL AS DOUBLE) AS conversion_goals, CAST(NULL AS DOUBLE) AS drop_goals_converted, CAST(NULL AS DOUBLE) AS tackles_completed, CAST(NULL AS DOUBLE) AS missed_tackles, CAST(NULL AS DOUBLE) AS total_tackles_per_minute, CAST(NULL AS DOUBLE) AS lineout_won_steal, CAST(NULL AS DOUBLE) AS mauls_won, CAST(NULL AS DOUBLE) AS ruck_turnovers, CAST(NULL AS DOUBLE) AS turnovers_lost, CAST(NULL AS DOUBLE) AS turnovers_conceded, CAST(NULL AS DOUBLE) AS turnover_knock_on, CAST(NULL AS DOUBLE) AS total_free_kicks_conceded FROM team_history
UNION ALL
SELECT team_id, match_id, CAST(NULL AS VARCHAR) AS players, tries, CAST(NULL AS DOUBLE) AS penalty_tries, CAST(NULL AS DOUBLE) AS conversions, penalty_goals, CAST(NULL AS DOUBLE) AS drop_goals, red_cards, yellow_cards, CAST(NULL AS DOUBLE) AS entries_22m, CAST(NULL AS DOUBLE) AS conversion_22m, line_breaks, carries, kicks, CAST(NULL AS DOUBLE) AS post_contact_metres, dominant_tackles, tackles_made, tackles_missed, turnovers_won, CAST(NULL AS DOUBLE) AS tackle_turnover, CAST(NULL AS DOUBLE) AS tackle_offload_allowed, CAST(NULL AS DOUBLE) AS ruck_speed_0_3_pct, CAST(NULL AS DOUBLE) AS ruck_speed_3_6_pct, CAST(NULL AS DOUBLE) AS ruck_speed_6_plus_pct, rucks_won, clean_breaks, lineouts_won, passes, penalties_conceded, CAST(NULL AS DOUBLE) AS possession, CAST(NULL AS DOUBLE) AS total_scrums, CAST(NULL AS DOUBLE) AS scrums_won, tackles, total_lineouts, metres_carried, try_assists, CAST(NULL AS DOUBLE) AS turnovers, offloads, 'player' AS entity, player_id, name, player_name, team, team_vs, team_vs_id, position, competition, competition_id, want_team, want_teamvs, game_date, weight_kg, height_cm, carries_per_minute, meters_run, runs, defenders_beaten, offload, points, kicks_from_hand, kick_percent_success, conversion_goals, drop_goals_converted, tackles_completed, missed_tackles, total_tackles_per_minute, lineout_won_steal, mauls_won, ruck_turnovers, turnovers_lost, turnovers_conceded, turnover_knock_on, total_free_kicks_conceded FROM player_history
