SELECT token, count(*) AS occurrences
FROM (
  SELECT unnest(string_split(regexp_replace(raw_line, '\t+$', ''), chr(9))) AS token
  FROM chat_lines
  WHERE NOT regexp_full_match(raw_line, '\t+')
)
GROUP BY token
