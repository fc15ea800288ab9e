SELECT user_id, user_nick, b_start_time, max(chat_now) AS last_seen_ms FROM ${ingest_chat_lines} GROUP BY ALL
