SELECT gift.row_key AS gift_key, chat.row_key AS chat_key, gift.ts_ms AS gift_ms, chat.ts_ms AS chat_ms, balloon_num, chat_text
FROM ${gift_cell_amounts} AS gift JOIN ${chat_cell_texts} AS chat USING (col_family, qualifier)
WHERE col_family = '1685531263000' AND qualifier = 'mossfinch42' AND floor(chat.ts_ms / 1000) >= floor(gift.ts_ms / 1000) - 20
