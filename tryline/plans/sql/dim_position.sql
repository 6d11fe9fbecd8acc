SELECT position_id, position, position_description, position_group, position_unit, shirt_number FROM ref_position
