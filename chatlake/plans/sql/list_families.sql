SELECT store, col_family, count(*) AS cell_count, count(DISTINCT row_key) AS row_key_count,
  count(DISTINCT qualifier) AS user_count, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM ${all_cells}
GROUP BY ALL
