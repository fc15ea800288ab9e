SELECT bj_id, b_start_time, user_id, list(balloon_num ORDER BY now_time, gift_id) AS amounts,
  list(total ORDER BY now_time, gift_id) AS running_totals,
  coalesce(list(balloon_num ORDER BY now_time, gift_id) FILTER (balloon_num > 5), []) AS large_amounts,
  sum(balloon_num)::BIGINT AS balloons, coalesce(string_agg(user_nick, ',' ORDER BY now_time, gift_id), '') AS nick_trail
FROM (
  SELECT *, (sum(balloon_num) OVER (PARTITION BY bj_id, b_start_time, user_id ORDER BY now_time, gift_id))::BIGINT AS total
  FROM ${placed_gifts}
  WHERE balloon_num IS NOT NULL
)
GROUP BY ALL
