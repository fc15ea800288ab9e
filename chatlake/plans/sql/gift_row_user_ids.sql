SELECT row_key, list(qualifier ORDER BY qualifier) AS user_list, string_agg(qualifier, ',' ORDER BY qualifier) AS user_ids
FROM gift_cells
WHERE col_family = '1685531263000'
GROUP BY row_key
