SELECT bj_id, epoch_ms(now_time)::DATE AS gift_day, count(*) AS gift_count, sum(balloon_num)::BIGINT AS balloons,
  max(balloon_num) AS largest_gift
FROM (SELECT DISTINCT * FROM gift_log)
WHERE bj_id IS NOT NULL AND now_time IS NOT NULL AND balloon_num IS NOT NULL
GROUP BY ALL
