-- However the lines are batched, the stream ends with the cells of a bulk load.
FROM ${load_chat_cells}
