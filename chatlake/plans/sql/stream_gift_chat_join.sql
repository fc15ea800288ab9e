SELECT * EXCLUDE (offset_s) FROM ${gift_chat_band_join} WHERE offset_s <= 0
