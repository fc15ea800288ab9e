SELECT bj_id, b_start_time, user_id, count(*) AS message_count,
  string_agg(chat_text, ', ' ORDER BY chat_now, chat_id) AS transcript
FROM ${placed_messages}
WHERE chat_text IS NOT NULL
GROUP BY ALL
