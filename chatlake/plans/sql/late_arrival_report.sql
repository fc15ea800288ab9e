WITH records AS (
  SELECT bj_id, chat_now, count(*) AS deliveries, max(chat_now) OVER (PARTITION BY bj_id ORDER BY chat_id) - chat_now AS delay
  FROM chat_log
  WHERE bj_id IS NOT NULL
  GROUP BY bj_id, chat_id, chat_now
)
SELECT bj_id, count(*) AS record_count, sum(deliveries - 1)::BIGINT AS repeat_count,
  count(*) FILTER (chat_now IS NULL) AS untimed_count, count(*) FILTER (delay > 60000) AS late_count, max(delay) AS max_delay_ms
FROM records
GROUP BY bj_id
