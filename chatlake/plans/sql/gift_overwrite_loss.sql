SELECT bj_id, b_start_time, count(*) AS gift_count, sum(balloon_num)::BIGINT AS balloons,
  count(*) FILTER (lost) AS lost_count, coalesce(sum(balloon_num) FILTER (lost), 0)::BIGINT AS lost_balloons
FROM (
  SELECT *, gift_id < max(gift_id) OVER (PARTITION BY bj_id, b_start_time, user_id, now_time) AS lost
  FROM ${placed_gifts}
  WHERE balloon_num IS NOT NULL
)
GROUP BY ALL
