SELECT ${nick_entry_id} AS entry_id, user_id, user_nick, b_start_time,
  min(chat_now) AS nick_start_ms, max(chat_now) AS nick_end_ms
FROM ${ingest_chat_lines}
GROUP BY user_id, user_nick, b_start_time
