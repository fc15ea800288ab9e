WITH cells AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY store, row_key) AS row_ms, count(*) OVER (PARTITION BY row_key, qualifier) AS stores
  FROM (SELECT 'chat' AS store, *, NULL AS balloon_num FROM chat_cells UNION ALL SELECT 'gift', * FROM ${gift_cell_amounts})
  WHERE col_family = '1685531263000'
)
SELECT qualifier AS user_id, count(*) FILTER (store = 'chat') AS chat_rows, count(*) FILTER (store = 'gift') AS gift_rows,
  count(*) FILTER (store = 'chat' AND stores = 2) AS shared_rows, coalesce(sum(balloon_num), 0)::BIGINT AS balloons,
  epoch_ms(min(row_ms)) AS first_ts, epoch_ms(max(row_ms)) AS last_ts
FROM cells
GROUP BY qualifier
