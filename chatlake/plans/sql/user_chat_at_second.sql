SELECT row_key, epoch_ms(ts_ms) AS ts, chat_text
FROM ${chat_cell_texts}
WHERE col_family = '1685531263000' AND qualifier = 'mossfinch42' AND ts_ms // 1000 = 1685538000
