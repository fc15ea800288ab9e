SELECT row_key, count(*) AS user_count, max(chat_text) FILTER (qualifier = 'mossfinch42') AS first_user_text,
  max(chat_text) FILTER (qualifier = 'tidewren7') AS second_user_text
FROM ${chat_cell_texts}
WHERE col_family = '1685531263000'
GROUP BY row_key
