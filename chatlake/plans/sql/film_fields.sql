-- The soundly quoted film records with the list f of their unquoted fields; an empty field is null.
SELECT file_name, line_no,
  list_transform(regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^",]*)', 1), lambda field:
    nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS f
FROM film_lines
WHERE line_no > 1 AND raw_line <> '' AND regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",]*))*')
