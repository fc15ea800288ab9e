SELECT row_key, qualifier AS user_id, balloon_num
FROM ${gift_cell_amounts}
WHERE col_family = '1685531263000' AND qualifier = 'mossfinch42'
