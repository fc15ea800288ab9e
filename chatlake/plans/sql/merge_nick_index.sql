SELECT user_id, user_nick, b_start_time, min(nick_start_ms) AS nick_start_ms, max(nick_end_ms) AS nick_end_ms,
  CASE WHEN count(DISTINCT origin) = 2 THEN 'both' ELSE min(origin) END AS found_in
FROM (
  SELECT * EXCLUDE (entry_id), 'index' AS origin FROM nick_index WHERE user_nick IS NOT NULL
  UNION ALL
  SELECT user_id, user_nick, b_start_time, chat_now, chat_now, 'lines' FROM ${ingest_chat_lines}
)
GROUP BY ALL
