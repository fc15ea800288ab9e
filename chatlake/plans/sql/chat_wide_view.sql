SELECT row_key, list({'user_id': qualifier, 'payload_hex': hex(payload)} ORDER BY qualifier) AS entries,
  epoch_ms(max(ts_ms)) AS ts
FROM chat_cells
WHERE col_family = '1685531263000'
GROUP BY row_key
