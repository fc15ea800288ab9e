SELECT chat_id, chat_text, lead(chat_id) OVER said AS next_chat_id, lead(chat_text) OVER said AS next_text,
  lead(chat_now) OVER said - chat_now AS gap_ms
FROM ${placed_messages}
WINDOW said AS (PARTITION BY bj_id, b_start_time, user_id ORDER BY chat_now, chat_id)
