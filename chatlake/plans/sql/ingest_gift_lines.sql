SELECT * EXCLUDE (raw_line, reason) FROM ${checked_gift_lines} WHERE reason IS NULL
