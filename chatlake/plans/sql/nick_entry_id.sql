-- An expression: the id of the index entry for the columns user_id, user_nick and b_start_time.
sha256(hex(user_id) || ':' || hex(user_nick) || ':' || hex(b_start_time::VARCHAR))[1:32]
