SELECT CASE store WHEN 'gift' THEN 'star' ELSE 'chat' END AS kind, row_key, ts_ms, hex(payload) AS payload_hex
FROM ${all_cells}
WHERE col_family = '1685531263000' AND qualifier = 'mossfinch42'
