-- The distinct gifts whose donor, broadcast and time are known.
SELECT DISTINCT gift_id, bj_id, b_start_time, user_id, user_nick, now_time, balloon_num,
  floor(now_time / 1000)::BIGINT AS gift_s
FROM gift_log
WHERE bj_id IS NOT NULL AND b_start_time IS NOT NULL AND user_id IS NOT NULL AND now_time IS NOT NULL
