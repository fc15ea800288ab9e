WITH decoded AS (
  SELECT 'chat' AS store, col_family, count(*) AS records, count(*) FILTER (message_pos = 0) AS intact,
    sum(strlen(chat_text)) AS total
  FROM ${export_all_chat_messages} GROUP BY col_family
  UNION ALL
  SELECT 'gift', col_family, count(*), count(*), sum(balloon_num)
  FROM ${gift_cell_amounts} WHERE octet_length(payload) = 4 GROUP BY col_family
), held AS (
  SELECT store, col_family, count(*) AS cells, max(max(ts_ms)) OVER (PARTITION BY col_family) < 1685793600000 AS finished
  FROM ${all_cells} GROUP BY store, col_family
)
SELECT store, col_family, finished, if(finished, coalesce(records, 0), 0) AS archived_rows,
  if(finished, cells - coalesce(intact, 0), 0) AS quarantined_cells, if(finished, 0, cells) AS cells_left,
  if(finished, coalesce(total, 0), 0)::BIGINT AS archived_total
FROM held LEFT JOIN decoded USING (store, col_family)
