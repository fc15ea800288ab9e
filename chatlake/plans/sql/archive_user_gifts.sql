SELECT row_key, hex(payload) AS payload_hex, epoch_ms(ts_ms) AS ts
FROM gift_cells
WHERE col_family = '1685531263000' AND qualifier = 'mossfinch42'
