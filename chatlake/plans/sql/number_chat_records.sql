SELECT chat_id, row_number() OVER (ORDER BY bj_id NULLS LAST, chat_now NULLS LAST, chat_id) - 1 AS record_pos, bj_id, chat_now
FROM (SELECT DISTINCT chat_id, bj_id, chat_now FROM chat_log)
