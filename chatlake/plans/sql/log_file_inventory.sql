SELECT source, file_name, count(*) AS line_count, sum(strlen(raw_line) + 1)::BIGINT AS byte_count
FROM (
  SELECT 'chat' AS source, * FROM chat_lines
  UNION ALL SELECT 'gift', * FROM gift_lines
  UNION ALL SELECT 'film', * FROM film_lines
)
GROUP BY ALL
