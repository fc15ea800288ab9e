SELECT user_id, nicks, list_filter(nicks, lambda nick, place: list_position(nicks, nick) = place) AS distinct_nicks
FROM (
  SELECT user_id, list(user_nick ORDER BY b_start_time, nick_start_ms NULLS LAST, user_nick) AS nicks
  FROM nick_index
  WHERE user_nick IS NOT NULL
  GROUP BY user_id
)
