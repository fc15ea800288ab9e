WITH salted AS (
  SELECT *, row_key LIKE '%^%^%' AS has_broadcaster,
    regexp_extract(row_key, '(?s)\^(.*)\^', 1) || '^' || col_family AS salted_text
  FROM chat_cells
), placed AS (
  SELECT *, (CASE WHEN has_broadcaster THEN ${salt_hash} % 16 ELSE 0 END)::INTEGER AS bucket FROM salted
)
SELECT row_key AS old_row_key, col_family, qualifier, bucket,
  CASE WHEN has_broadcaster THEN bucket || substring(row_key, strpos(row_key, '^')) ELSE row_key END AS row_key,
  ts_ms, hex(payload) AS payload_hex
FROM placed
