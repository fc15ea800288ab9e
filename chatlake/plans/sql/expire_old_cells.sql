SELECT store, col_family, count(*) FILTER (ts_ms < 1685707200000) AS expired_count,
  count(*) FILTER (ts_ms >= 1685707200000) AS kept_count,
  min(ts_ms) FILTER (ts_ms >= 1685707200000) AS oldest_kept_ms, max(ts_ms) < 1685707200000 AS dropped
FROM ${all_cells}
GROUP BY ALL
