WITH RECURSIVE walk AS (
  SELECT row_key, col_family, qualifier AS user_id, ts_ms, ('0x' || hex(payload)[1:8])::BIGINT AS announced,
    -1 AS message_pos, '' AS text_hex, hex(payload)[9:] AS rest
  FROM chat_cells
  WHERE octet_length(payload) >= 4
  UNION ALL
  SELECT row_key, col_family, user_id, ts_ms, announced, message_pos + 1, substring(rest, 5, digits), rest[5 + digits:]
  FROM (SELECT *, 2 * try_cast('0x' || rest[1:4] AS INTEGER) AS digits FROM walk)
  WHERE message_pos + 1 < announced AND length(rest) >= 4 + digits
)
SELECT row_key, col_family, user_id, message_pos, chat_text, ts_ms
FROM (SELECT *, ${decoded_text} AS chat_text FROM walk WHERE message_pos >= 0)
WINDOW cell AS (PARTITION BY row_key, col_family, user_id)
QUALIFY count(chat_text) OVER cell = announced AND min(length(rest)) OVER cell = 0
