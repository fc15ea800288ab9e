SELECT user_id, user_nick, b_start_time, min(chat_now) AS nick_start_ms, max(chat_now) AS nick_end_ms
FROM chat_log
WHERE user_id IS NOT NULL AND user_nick IS NOT NULL AND b_start_time IS NOT NULL AND chat_now IS NOT NULL
GROUP BY ALL
