SELECT bj_id, b_start_time, chat_text, count(*) AS message_count, count(DISTINCT user_id) AS user_count,
  min(chat_now) AS first_ms, max(chat_now) AS last_ms
FROM ${placed_messages}
WHERE chat_text IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
