SELECT DISTINCT ${nick_entry_id} AS entry_id, user_id, user_nick, b_start_time FROM ${ingest_gift_lines}
