WITH judged AS (
  SELECT 'chat' AS store, cell.col_family, message_pos IS NOT NULL AS intact, cell.chat_text IS NOT NULL AS readable
  FROM ${chat_cell_texts} AS cell LEFT JOIN ${export_all_chat_messages} AS message
    ON message_pos = 0 AND (cell.row_key, cell.col_family, qualifier) = (message.row_key, message.col_family, user_id)
  UNION ALL
  SELECT 'gift', col_family, octet_length(payload) = 4, octet_length(payload) >= 4 FROM gift_cells
)
SELECT store, col_family, count(*) FILTER (intact) AS intact_count,
  count(*) FILTER (readable AND NOT intact) AS readable_count, count(*) FILTER (NOT readable) AS unreadable_count
FROM judged
GROUP BY ALL
