SELECT file_name, line_no, film_id, film_name
FROM ${load_film_index}
WHERE regexp_matches(film_name, '(^|[^\p{L}\p{Nd}])[Bb][Ii][Gg]($|[^\p{L}\p{Nd}])')
