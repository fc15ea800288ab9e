WITH RECURSIVE messages AS (
  SELECT DISTINCT chat_id, bj_id, user_id, chat_now
  FROM chat_log
  WHERE bj_id IS NOT NULL AND user_id IS NOT NULL AND chat_now IS NOT NULL
), nodes AS (
  SELECT bj_id, 1 / count(*) OVER () AS even_share FROM messages GROUP BY bj_id
), moves AS (
  SELECT origin, bj_id, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
  FROM (SELECT lag(bj_id) OVER (PARTITION BY user_id ORDER BY chat_now, chat_id) AS origin, bj_id FROM messages)
  WHERE origin <> bj_id
  GROUP BY origin, bj_id
), matrix AS (
  SELECT sender.bj_id AS origin, receiver.bj_id, 0.15 * receiver.even_share + 0.85
    * CASE WHEN sender.bj_id IN (SELECT origin FROM moves) THEN coalesce(share, 0) ELSE receiver.even_share END AS share
  FROM nodes AS sender CROSS JOIN nodes AS receiver
  LEFT JOIN moves ON moves.origin = sender.bj_id AND moves.bj_id = receiver.bj_id
), scores(iteration, bj_id, score) AS (
  SELECT 0, bj_id, even_share FROM nodes
  UNION ALL
  SELECT iteration + 1, matrix.bj_id, sum(score * share) FROM scores JOIN matrix ON origin = scores.bj_id
  WHERE iteration < 20
  GROUP BY ALL
)
SELECT bj_id, score FROM scores WHERE iteration = 20
