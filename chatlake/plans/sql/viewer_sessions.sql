WITH gaps AS (
  SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY user_id, bj_id ORDER BY time_ms) AS gap_ms
  FROM ${all_records}
  WHERE user_id IS NOT NULL AND bj_id IS NOT NULL AND time_ms IS NOT NULL
)
SELECT user_id, bj_id, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(chat_id) AS message_count,
  count(gift_id) AS gift_count, coalesce(sum(balloon_num), 0)::BIGINT AS balloons
FROM (SELECT *, count(*) FILTER (gap_ms > 1800000) OVER (PARTITION BY user_id, bj_id ORDER BY time_ms) AS pauses FROM gaps)
GROUP BY user_id, bj_id, pauses
