SELECT row_key, qualifier AS user_id, chat_text
FROM ${chat_cell_texts}
WHERE col_family = '1685531263000' AND qualifier = 'mossfinch42'
