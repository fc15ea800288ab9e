SELECT col_family, count(*) FILTER (payload IS NULL) AS only_in_lines, count(*) FILTER (payload_hex IS NULL) AS only_in_store,
  count(*) FILTER (hex(payload)[1:8] = payload_hex) AS same_amount,
  count(*) FILTER (hex(payload)[1:8] <> payload_hex) AS other_amount
FROM ${load_gift_cells} FULL JOIN gift_cells USING (row_key, col_family, qualifier)
GROUP BY ALL
