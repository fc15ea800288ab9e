WITH chatters AS (
  SELECT bj_id, row_number() OVER (PARTITION BY bj_id ORDER BY count(DISTINCT chat_id) DESC, user_id) - 1 AS rank_pos,
    user_id AS chatter_id, count(DISTINCT chat_id) AS message_count
  FROM chat_log
  WHERE bj_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY bj_id, user_id
), donors AS (
  SELECT bj_id, row_number() OVER (PARTITION BY bj_id ORDER BY balloons DESC, user_id) - 1 AS rank_pos,
    user_id AS donor_id, balloons
  FROM ${donor_totals}
)
FROM chatters JOIN donors USING (bj_id, rank_pos)
