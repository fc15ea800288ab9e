WITH cells AS (
  SELECT *, CASE WHEN row_key LIKE '%^%^%' THEN regexp_extract(row_key, '(?s)\^(.*)\^', 1) END AS bj_id FROM ${all_cells}
), starts AS (
  SELECT DISTINCT bj_id, try_cast(col_family AS BIGINT) AS start_ms FROM cells
  WHERE regexp_full_match(col_family, '[1-9][0-9]{0,17}')
), placed AS (
  SELECT *, (SELECT max(start_ms)::VARCHAR FROM starts s WHERE s.bj_id = c.bj_id AND start_ms <= ts_ms) AS target
  FROM cells c WHERE col_family = 'legacy_cf'
), judged AS (
  SELECT p.*, CASE WHEN target IS NULL THEN 'unplaced' WHEN c.store IS NULL THEN 'moved' ELSE 'blocked' END AS outcome
  FROM placed p LEFT JOIN cells c
    ON c.store = p.store AND c.row_key = p.row_key AND c.qualifier = p.qualifier AND c.col_family = p.target
  UNION ALL
  SELECT *, NULL, 'kept' FROM cells WHERE col_family <> 'legacy_cf'
)
SELECT store, row_key, CASE WHEN outcome = 'moved' THEN target ELSE col_family END AS col_family, qualifier, ts_ms,
  hex(payload) AS payload_hex, outcome
FROM judged
