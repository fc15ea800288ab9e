WITH indexed AS (
  SELECT b_start_time::VARCHAR AS col_family, user_id, count(*) AS entries FROM nick_index GROUP BY ALL
), held AS (
  SELECT col_family, qualifier AS user_id, count(*) AS cells FROM chat_cells GROUP BY ALL
)
SELECT col_family, user_id, coalesce(entries, 0) AS entry_count, coalesce(cells, 0) AS cell_count,
  CASE WHEN entries IS NULL THEN 'not_indexed' ELSE 'no_cells' END AS verdict
FROM indexed FULL JOIN held USING (col_family, user_id)
WHERE entries IS NULL OR cells IS NULL
