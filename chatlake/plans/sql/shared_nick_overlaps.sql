SELECT user_nick, a.user_id AS user_a, b.user_id AS user_b,
  min(greatest(a.nick_start_ms, b.nick_start_ms)) AS first_ms, max(least(a.nick_end_ms, b.nick_end_ms)) AS last_ms
FROM nick_index AS a JOIN nick_index AS b USING (user_nick)
WHERE user_nick <> '' AND a.user_id < b.user_id AND a.nick_start_ms <= a.nick_end_ms AND b.nick_start_ms <= b.nick_end_ms
  AND a.nick_start_ms <= b.nick_end_ms AND b.nick_start_ms <= a.nick_end_ms
GROUP BY ALL
