-- needs: season_matches, season_participants
SELECT team_id, match_id, to_json(players) AS players,
       CASE WHEN isnan(tries) THEN NULL ELSE tries END AS tries,
       CASE WHEN isnan(penalty_tries) THEN NULL ELSE penalty_tries END AS penalty_tries,
       CASE WHEN isnan(conversions) THEN NULL ELSE conversions END AS conversions,
       CASE WHEN isnan(penalty_goals) THEN NULL ELSE penalty_goals END AS penalty_goals,
       CASE WHEN isnan(drop_goals) THEN NULL ELSE drop_goals END AS drop_goals,
       CASE WHEN isnan(red_cards) THEN NULL ELSE red_cards END AS red_cards,
       CASE WHEN isnan(yellow_cards) THEN NULL ELSE yellow_cards END AS yellow_cards,
       CASE WHEN isnan(entries_22m) THEN NULL ELSE entries_22m END AS entries_22m,
       CASE WHEN isnan(conversion_22m) THEN NULL ELSE conversion_22m END AS conversion_22m,
       CASE WHEN isnan(line_breaks) THEN NULL ELSE line_breaks END AS line_breaks,
       CASE WHEN isnan(carries) THEN NULL ELSE carries END AS carries,
       CASE WHEN isnan(kicks) THEN NULL ELSE kicks END AS kicks,
       CASE WHEN isnan(post_contact_metres) THEN NULL ELSE post_contact_metres END AS post_contact_metres,
       CASE WHEN isnan(dominant_tackles) THEN NULL ELSE dominant_tackles END AS dominant_tackles,
       CASE WHEN isnan(tackles_made) THEN NULL ELSE tackles_made END AS tackles_made,
       CASE WHEN isnan(tackles_missed) THEN NULL ELSE tackles_missed END AS tackles_missed,
       CASE WHEN isnan(turnovers_won) THEN NULL ELSE turnovers_won END AS turnovers_won,
       CASE WHEN isnan(tackle_turnover) THEN NULL ELSE tackle_turnover END AS tackle_turnover,
       CASE WHEN isnan(tackle_offload_allowed) THEN NULL ELSE tackle_offload_allowed END AS tackle_offload_allowed,
       CASE WHEN isnan(ruck_speed_0_3_pct) THEN NULL ELSE ruck_speed_0_3_pct END AS ruck_speed_0_3_pct,
       CASE WHEN isnan(ruck_speed_3_6_pct) THEN NULL ELSE ruck_speed_3_6_pct END AS ruck_speed_3_6_pct,
       CASE WHEN isnan(ruck_speed_6_plus_pct) THEN NULL ELSE ruck_speed_6_plus_pct END AS ruck_speed_6_plus_pct,
       CASE WHEN isnan(rucks_won) THEN NULL ELSE rucks_won END AS rucks_won,
       CASE WHEN isnan(clean_breaks) THEN NULL ELSE clean_breaks END AS clean_breaks,
       CASE WHEN isnan(lineouts_won) THEN NULL ELSE lineouts_won END AS lineouts_won,
       CASE WHEN isnan(passes) THEN NULL ELSE passes END AS passes,
       CASE WHEN isnan(penalties_conceded) THEN NULL ELSE penalties_conceded END AS penalties_conceded,
       CASE WHEN isnan(possession) THEN NULL ELSE possession END AS possession,
       CASE WHEN isnan(total_scrums) THEN NULL ELSE total_scrums END AS total_scrums,
       CASE WHEN isnan(scrums_won) THEN NULL ELSE scrums_won END AS scrums_won,
       CASE WHEN isnan(tackles) THEN NULL ELSE tackles END AS tackles,
       CASE WHEN isnan(total_lineouts) THEN NULL ELSE total_lineouts END AS total_lineouts,
       CASE WHEN isnan(metres_carried) THEN NULL ELSE metres_carried END AS metres_carried,
       CASE WHEN isnan(try_assists) THEN NULL ELSE try_assists END AS try_assists,
       CASE WHEN isnan(turnovers) THEN NULL ELSE turnovers END AS turnovers,
       CASE WHEN isnan(offloads) THEN NULL ELSE offloads END AS offloads
FROM team_history
WHERE match_id IN (SELECT match_id FROM season_matches)
  AND team_id IN (SELECT team_id FROM season_participants)
