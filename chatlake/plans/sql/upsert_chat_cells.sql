SELECT row_key, col_family, qualifier, greatest(loaded.ts_ms, kept.ts_ms) AS ts_ms,
  CASE WHEN kept.ts_ms IS NULL OR loaded.ts_ms >= kept.ts_ms THEN loaded.payload_hex ELSE hex(payload) END AS payload_hex,
  CASE WHEN kept.ts_ms IS NULL THEN 'inserted' WHEN loaded.ts_ms >= kept.ts_ms THEN 'replaced' ELSE 'kept' END AS outcome
FROM ${load_chat_cells} AS loaded FULL JOIN chat_cells AS kept USING (row_key, col_family, qualifier)
