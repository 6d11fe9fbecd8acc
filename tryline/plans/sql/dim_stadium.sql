SELECT ('0x' || substr(md5(stadium_id), 1, 15))::BIGINT AS stadium_key, * FROM ref_stadium
