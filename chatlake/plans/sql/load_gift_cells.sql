SELECT '0^' || bj_id || '^' || strftime(epoch_ms(now_time), '%Y%m%d-%H%M%S.%g') AS row_key,
  b_start_time::VARCHAR AS col_family, user_id AS qualifier, now_time AS ts_ms,
  printf('%08X', (balloon_num + 4294967296) % 4294967296) AS payload_hex
FROM ${ingest_gift_lines}
QUALIFY row_number() OVER (PARTITION BY bj_id, b_start_time, user_id, now_time ORDER BY file_name DESC, line_no DESC) = 1
