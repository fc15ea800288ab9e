SELECT bj_id, b_start_time, floor(chat_now / 60000)::BIGINT * 60000 AS minute_ms, count(DISTINCT chat_id) AS message_count,
  count(DISTINCT user_id) AS chatter_count, max(all_viewer) AS peak_viewers
FROM chat_log
WHERE bj_id IS NOT NULL AND b_start_time IS NOT NULL AND chat_now IS NOT NULL
GROUP BY ALL
