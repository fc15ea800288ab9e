SELECT sha256(hex(file_name) || ':' || hex(line_no::VARCHAR))[1:32] AS entry_id, file_name, line_no,
  CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS film_id,
  f[2] AS film_name, f[3] AS genre,
  CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[4] >= '0001' THEN try_cast(f[4] AS DATE) END AS released,
  CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS run_minutes,
  CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(f[6] AS DOUBLE) END AS rating,
  CASE lower(f[7]) WHEN 'true' THEN true WHEN 'false' THEN false END AS subtitled
FROM ${film_fields}
