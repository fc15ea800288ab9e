SELECT row_key, col_family, qualifier AS user_id, user_nick,
  CASE WHEN user_nick IS NOT NULL THEN greatest(nick_start_ms - ts_ms, ts_ms - nick_end_ms, 0) END AS distance_ms
FROM gift_cells LEFT JOIN (
  FROM nick_index WHERE user_nick IS NOT NULL AND nick_start_ms IS NOT NULL AND nick_end_ms IS NOT NULL
) AS entry ON entry.user_id = qualifier AND b_start_time::VARCHAR = col_family
QUALIFY row_number() OVER (PARTITION BY row_key, col_family, qualifier ORDER BY distance_ms, nick_start_ms DESC, user_nick) = 1
