SELECT gift_id, chat_id, chat_text, now_time - chat_now AS gap_ms
FROM ${placed_gifts} AS gift LEFT JOIN ${placed_messages} AS chat
  ON gift.bj_id = chat.bj_id AND gift.b_start_time = chat.b_start_time AND gift.user_id = chat.user_id AND chat_now <= now_time
QUALIFY row_number() OVER (PARTITION BY gift_id ORDER BY chat_now DESC, chat_id DESC) = 1
