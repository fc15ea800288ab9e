-- Every chat line with its kept fields and, if it is malformed, the reason.
SELECT file_name, line_no, raw_line, f[1] AS bj_id,
  CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS b_start_time,
  f[3] AS b_title, f[11] AS user_id, f[13] AS user_nick, f[17] AS chat_text,
  CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN try_cast(f[18] AS BIGINT) END AS chat_now,
  CASE WHEN len(f) < 18 THEN 'too_few_fields'
       WHEN b_start_time IS NULL THEN 'bad_start_time'
       WHEN chat_now IS NULL OR chat_now NOT BETWEEN 0 AND 253402300799999 THEN 'bad_time' END AS reason
FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM chat_lines)
