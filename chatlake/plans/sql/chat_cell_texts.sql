-- The chat cells with their first message.
SELECT * EXCLUDE (size, text_hex), ${decoded_text} AS chat_text
FROM (
  SELECT *, CASE WHEN octet_length(payload) >= 6 + size THEN substring(hex(payload), 13, 2 * size) END AS text_hex
  FROM (SELECT *, try_cast('0x' || substring(hex(payload), 9, 4) AS INTEGER) AS size FROM chat_cells)
)
