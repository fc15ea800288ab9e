SELECT min(entry_id) AS entry_id, user_id, user_nick, b_start_time,
  min(nick_start_ms) AS nick_start_ms, max(nick_end_ms) AS nick_end_ms
FROM nick_index
WHERE user_nick IS NOT NULL
GROUP BY ALL
