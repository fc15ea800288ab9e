-- DuckDB's edit distance counts bytes, so the three kinds of edit are spelled out over code points.
WITH asked AS (
  SELECT request_id, translate(trim(user_nick, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a
  FROM nick_requests
), known AS (
  SELECT user_nick, count(DISTINCT user_id) AS user_count,
    translate(trim(user_nick, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b
  FROM nick_index
  GROUP BY user_nick
)
SELECT request_id, user_nick, (a <> b)::INTEGER AS distance, user_count
FROM asked JOIN known ON abs(length(a) - length(b)) <= 1
WHERE a <> '' AND b <> '' AND list_bool_or(list_transform(range(length(a) + 1), lambda same:
  left(a, same) = left(b, same)
  AND (a[same + 2:] = b[same + 2:] OR a[same + 1:] = b[same + 2:] OR a[same + 2:] = b[same + 1:])))
