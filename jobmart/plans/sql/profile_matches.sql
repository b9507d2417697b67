SELECT user_id, id FROM matches
