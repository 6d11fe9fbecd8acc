SELECT ('0x' || substr(md5(t.team_id), 1, 15))::BIGINT AS team_key, t.team_id, t.team_name,
       split_part(t.team_name, ' ', 1) AS team_name_short,
       t.nickname, t.short_code, t.year_formed, t.squad_size, t.club_captain, t.mascot_name,
       t.mascot_description, t.home_shirt_details, t.away_shirt_details, t.third_strip_details,
       t.kit_manufacturer, t.main_shirt_sponsor, t.premiership_titles, t.last_premiership_title,
       t.european_champions_cup_titles, t.social_media_handle, t.official_website, t.chairperson,
       t.director_of_rugby, t.head_coach,
       ('0x' || substr(md5(s.stadium_id), 1, 15))::BIGINT AS home_stadium_key
FROM ref_team t
LEFT JOIN ref_stadium s ON s.club_name = t.team_name AND s.venue_type = 'Primary Home'
