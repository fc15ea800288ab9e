SELECT * FROM ${lookup_nick_by_broadcast} ORDER BY user_id, col_family, row_key LIMIT 3
