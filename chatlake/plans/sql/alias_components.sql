WITH RECURSIVE pairs AS (
  SELECT DISTINCT user_id, user_nick FROM ${all_records} WHERE user_id <> '' AND user_nick <> ''
), reach(origin, user_id) AS (
  SELECT user_id, user_id FROM pairs
  UNION
  SELECT origin, other.user_id FROM reach JOIN pairs AS own USING (user_id) JOIN pairs AS other USING (user_nick)
), members AS (
  SELECT user_id, min(origin) AS component_id FROM reach GROUP BY user_id
)
SELECT user_id, component_id, user_count, nick_count
FROM members JOIN (
  SELECT component_id, count(DISTINCT user_id) AS user_count, count(DISTINCT user_nick) AS nick_count
  FROM members JOIN pairs USING (user_id)
  GROUP BY component_id
) USING (component_id)
