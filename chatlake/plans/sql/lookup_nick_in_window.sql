SELECT entry_id, user_nick, user_id, row_key, ts_ms, chat_text
FROM nick_index JOIN ${chat_cell_texts} ON qualifier = user_id
WHERE user_nick = '뭉게솥별' AND col_family = '1685531263000'
  AND floor(nick_start_ms / 1000) <= floor(ts_ms / 1000) AND floor(ts_ms / 1000) < floor(nick_end_ms / 1000)
