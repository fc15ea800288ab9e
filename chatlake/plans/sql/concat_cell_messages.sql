SELECT bj_id, b_start_time, user_id, chat_now, count(*) AS message_count,
  coalesce(string_agg(chat_text, '' ORDER BY chat_id), '') AS joined_text
FROM chat_log
WHERE bj_id IS NOT NULL AND b_start_time IS NOT NULL AND user_id IS NOT NULL AND chat_now IS NOT NULL
GROUP BY ALL
