SELECT team_id, source_team_id, ('0x' || substr(md5(team_id), 1, 15))::BIGINT AS team_key FROM ref_team
