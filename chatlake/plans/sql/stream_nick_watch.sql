SELECT DISTINCT request_id, chat_id, bj_id, user_id, chat_now, chat_text FROM chat_log JOIN nick_requests USING (user_nick)
