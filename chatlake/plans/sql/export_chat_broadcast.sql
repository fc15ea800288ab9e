SELECT row_key, col_family::BIGINT AS b_start_time, qualifier AS user_id, chat_text, ts_ms
FROM ${chat_cell_texts}
WHERE col_family = '1685531263000' AND chat_text IS NOT NULL
