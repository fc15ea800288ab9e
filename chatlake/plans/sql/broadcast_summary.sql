SELECT bj_id, b_start_time, count(chat_id) AS message_count,
  count(DISTINCT user_id) FILTER (chat_id IS NOT NULL) AS chatter_count, count(gift_id) AS gift_count,
  count(DISTINCT user_id) FILTER (gift_id IS NOT NULL) AS donor_count,
  count(DISTINCT user_id) - chatter_count AS silent_donor_count,
  coalesce(sum(balloon_num), 0)::BIGINT AS balloons, max(all_viewer) AS peak_viewers,
  last(b_title ORDER BY time_ms, chat_id)
    FILTER (chat_id IS NOT NULL AND b_title IS NOT NULL AND time_ms IS NOT NULL) AS last_title
FROM ${all_records}
WHERE bj_id IS NOT NULL AND b_start_time IS NOT NULL
GROUP BY bj_id, b_start_time
