WITH fields(field_pos, field_name) AS (
  VALUES (0, 'film_id'), (1, 'name'), (2, 'genre'), (3, 'released'), (4, 'run_minutes'), (5, 'rating'), (6, 'subtitled')
), found AS (
  SELECT fields.*, line_no, f[field_pos + 1] AS v FROM fields LEFT JOIN ${film_fields} ON true
)
SELECT field_pos, field_name,
  CASE WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')) AND count(try_cast(v AS INTEGER)) = count(v) THEN 'int'
       WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')) AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
       WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
       WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
       WHEN bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND v >= '0001')
        AND count(try_cast(v AS DATE)) = count(v) THEN 'date'
       ELSE 'string' END AS inferred_type,
  count(v) AS value_count, count(line_no) - count(v) AS null_count
FROM found
GROUP BY field_pos, field_name
