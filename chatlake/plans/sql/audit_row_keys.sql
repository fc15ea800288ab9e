WITH cut AS (
  SELECT *, regexp_extract(row_key, '(?s)^([0-9]{1,9})\^(.*)\^([0-9]{8}-[0-9]{6}\.[0-9]{3})$', ['salt', 'owner', 'clock']) AS part
  FROM ${all_cells}
), checked AS (
  SELECT *, try_strptime(part.clock, '%Y%m%d-%H%M%S.%g') AS moment,
    coalesce(year(moment) >= 1970 AND strftime(moment, '%Y%m%d-%H%M%S.%g') = part.clock, false) AS sound
  FROM cut
)
SELECT store, row_key, col_family, qualifier, CASE WHEN sound THEN try_cast(part.salt AS INTEGER) END AS bucket,
  CASE WHEN sound THEN part.owner END AS bj_id, CASE WHEN sound THEN epoch_ms(moment) END AS key_ms,
  CASE WHEN NOT sound THEN 'bad_key' WHEN key_ms <> ts_ms THEN 'time_differs' ELSE 'ok' END AS verdict
FROM checked
