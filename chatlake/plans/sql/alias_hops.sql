WITH RECURSIVE pairs AS (
  SELECT DISTINCT user_id, user_nick FROM nick_index WHERE user_id <> '' AND user_nick <> ''
), reach(user_id, hop_count, via_nick) USING KEY (user_id) AS (
  SELECT user_id, 0, user_nick FROM pairs WHERE user_nick = 'PlumKettle'
  UNION ALL
  SELECT other.user_id, min(hop_count) + 1, min(user_nick)
  FROM reach JOIN pairs AS own USING (user_id) JOIN pairs AS other USING (user_nick)
  WHERE other.user_id NOT IN (SELECT user_id FROM recurring.reach)
  GROUP BY other.user_id
)
FROM reach
