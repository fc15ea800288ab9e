WITH windows AS (
  SELECT bj_id, b_start_time, (floor(chat_now / 10000)::BIGINT - back) * 10000 AS window_start_ms,
    count(DISTINCT chat_id) AS message_count
  FROM (SELECT *, unnest(range(6)) AS back FROM chat_log)
  WHERE bj_id IS NOT NULL AND b_start_time IS NOT NULL AND chat_now IS NOT NULL
  GROUP BY ALL
)
SELECT bj_id, b_start_time,
  row_number() OVER (PARTITION BY bj_id, b_start_time ORDER BY message_count DESC, window_start_ms)::INTEGER AS peak_rank,
  window_start_ms, message_count
FROM windows AS own
WHERE NOT EXISTS (
  FROM windows AS other
  WHERE other.bj_id = own.bj_id AND other.b_start_time = own.b_start_time
    AND abs(other.window_start_ms - own.window_start_ms) < 60000
    AND (other.message_count, -other.window_start_ms) > (own.message_count, -own.window_start_ms)
)
QUALIFY peak_rank <= 3
