WITH audiences AS (
  SELECT *, count(*) OVER (PARTITION BY bj_id) AS size
  FROM (SELECT DISTINCT bj_id, user_id FROM chat_log WHERE bj_id IS NOT NULL AND user_id <> '')
)
SELECT a.bj_id AS bj_a, b.bj_id AS bj_b, count(*) AS shared_count, count(*) / (min(a.size + b.size) - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b USING (user_id)
WHERE a.bj_id < b.bj_id
GROUP BY ALL
HAVING count(*) >= 2
