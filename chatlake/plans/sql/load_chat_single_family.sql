SELECT * REPLACE ('block_ttl_cf' AS col_family)
FROM ${load_chat_cells} AS cell
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY cell.col_family::BIGINT DESC) = 1
