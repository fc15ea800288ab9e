-- The distinct messages whose author, broadcast and time are known.
SELECT DISTINCT chat_id, bj_id, b_start_time, user_id, chat_now, chat_text, floor(chat_now / 1000)::BIGINT AS chat_s
FROM chat_log
WHERE bj_id IS NOT NULL AND b_start_time IS NOT NULL AND user_id IS NOT NULL AND chat_now IS NOT NULL
