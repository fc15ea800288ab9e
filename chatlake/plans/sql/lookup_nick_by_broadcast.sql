SELECT qualifier AS user_id, col_family, row_key, ts_ms, chat_text
FROM ${chat_cell_texts}
WHERE EXISTS (
  FROM nick_index AS hit WHERE user_nick = 'PlumKettle' AND hit.user_id = qualifier AND b_start_time::VARCHAR = col_family
)
