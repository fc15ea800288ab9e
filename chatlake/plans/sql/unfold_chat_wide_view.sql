SELECT row_key, col_family, qualifier, hex(payload) AS payload_hex FROM chat_cells WHERE col_family = '1685531263000'
