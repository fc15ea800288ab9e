-- The distinct records of both logs.
SELECT chat_id, NULL::BIGINT AS gift_id, bj_id, b_start_time, b_title, all_viewer, user_id, user_nick,
  chat_now AS time_ms, NULL::INTEGER AS balloon_num
FROM chat_log
UNION
SELECT NULL, gift_id, bj_id, b_start_time, b_title, all_viewer, user_id, user_nick, now_time, balloon_num FROM gift_log
