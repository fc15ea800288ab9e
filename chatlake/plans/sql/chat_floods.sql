WITH messages AS ${placed_messages}, bursts AS (
  SELECT bj_id, b_start_time, user_id, own.chat_id, own.chat_now, count(*) AS burst
  FROM messages AS own JOIN messages AS other USING (bj_id, b_start_time, user_id)
  WHERE other.chat_now > own.chat_now - 10000 AND other.chat_now <= own.chat_now
  GROUP BY ALL
)
SELECT bj_id, b_start_time, user_id, max(burst) AS max_burst, count(*) AS flagged_count, min(chat_now) AS first_flag_ms
FROM bursts
WHERE burst >= 5
GROUP BY ALL
