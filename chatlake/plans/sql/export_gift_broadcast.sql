SELECT row_key, col_family::BIGINT AS b_start_time, qualifier AS user_id, balloon_num, ts_ms
FROM ${gift_cell_amounts}
WHERE col_family = '1685531263000' AND balloon_num IS NOT NULL
