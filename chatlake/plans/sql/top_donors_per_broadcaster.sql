SELECT bj_id, row_number() OVER (PARTITION BY bj_id ORDER BY sum(balloon_num) DESC, user_id)::INTEGER AS donor_rank, user_id,
  last(user_nick ORDER BY now_time, gift_id) FILTER (user_nick IS NOT NULL) AS user_nick,
  sum(balloon_num)::BIGINT AS balloons, count(*) AS gift_count
FROM (SELECT DISTINCT * FROM gift_log)
WHERE bj_id IS NOT NULL AND user_id IS NOT NULL AND now_time IS NOT NULL AND balloon_num IS NOT NULL
GROUP BY bj_id, user_id
QUALIFY donor_rank <= 10
