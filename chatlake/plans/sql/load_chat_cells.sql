SELECT '0^' || bj_id || '^' || strftime(epoch_ms(chat_now), '%Y%m%d-%H%M%S.%g') AS row_key,
  b_start_time::VARCHAR AS col_family, user_id AS qualifier, chat_now AS ts_ms,
  printf('%08X', count(*))
    || string_agg(printf('%04X', length(text_hex) // 2) || text_hex, '' ORDER BY file_name, line_no) AS payload_hex
FROM (SELECT *, ${encoded_text} AS text_hex FROM ${ingest_chat_lines})
WHERE length(text_hex) <= 2 * 65535
GROUP BY bj_id, b_start_time, user_id, chat_now
