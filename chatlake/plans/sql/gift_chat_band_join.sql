SELECT gift_id, chat_id, user_id, (chat_s - gift_s)::INTEGER AS offset_s, balloon_num, chat_text
FROM ${placed_gifts} JOIN ${placed_messages} USING (bj_id, b_start_time, user_id)
WHERE chat_s - gift_s BETWEEN -20 AND 20
