-- Every gift line with its kept fields and, if it is malformed, the reason.
SELECT file_name, line_no, raw_line, f[1] AS bj_id,
  CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS b_start_time,
  f[3] AS b_title, f[10] AS user_id, f[12] AS user_nick,
  CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+') THEN try_cast(f[14] AS BIGINT) END AS now_time,
  CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN try_cast(f[13] AS INTEGER) END AS balloon_num,
  CASE WHEN len(f) < 14 THEN 'too_few_fields'
       WHEN b_start_time IS NULL THEN 'bad_start_time'
       WHEN now_time IS NULL OR now_time NOT BETWEEN 0 AND 253402300799999 THEN 'bad_time'
       WHEN balloon_num IS NULL THEN 'bad_amount' END AS reason
FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM gift_lines)
