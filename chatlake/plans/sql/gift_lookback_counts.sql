SELECT gift_id, count(chat_id) AS message_count, min(chat_now) AS first_chat_ms
FROM ${placed_gifts} AS gift LEFT JOIN ${placed_messages} AS chat
  ON gift.bj_id = chat.bj_id AND gift.b_start_time = chat.b_start_time AND gift.user_id = chat.user_id AND chat_s >= gift_s - 20
GROUP BY gift_id
