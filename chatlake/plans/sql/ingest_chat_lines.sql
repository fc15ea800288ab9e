SELECT * EXCLUDE (raw_line, reason) FROM ${checked_chat_lines} WHERE reason IS NULL
