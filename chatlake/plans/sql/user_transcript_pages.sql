SELECT bj_id, b_start_time, user_id, page_no, count(*) AS message_count,
  string_agg(chat_text, ', ' ORDER BY chat_now, chat_id) AS transcript
FROM (
  SELECT *, (row_number() OVER (PARTITION BY bj_id, b_start_time, user_id ORDER BY chat_now, chat_id) - 1) // 20 AS page_no
  FROM ${placed_messages}
  WHERE chat_text IS NOT NULL
)
GROUP BY ALL
