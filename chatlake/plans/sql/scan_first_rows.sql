SELECT row_key, qualifier AS user_id, ts_ms, chat_text
FROM ${chat_cell_texts}
WHERE col_family = '1685531263000'
QUALIFY dense_rank() OVER (ORDER BY row_key) <= 4
