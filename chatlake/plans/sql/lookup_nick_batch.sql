SELECT DISTINCT request_id, user_id, col_family, row_key, ts_ms, chat_text
FROM nick_requests
JOIN nick_index USING (user_nick)
JOIN ${chat_cell_texts} ON qualifier = user_id AND col_family = b_start_time::VARCHAR
WHERE ts_ms BETWEEN nick_start_ms AND nick_end_ms
