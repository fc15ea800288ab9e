SELECT file_name, count(*) - count(reason) AS loaded_count, count(reason) AS rejected_count,
  coalesce(sum(balloon_num) FILTER (reason IS NULL), 0)::BIGINT AS balloons,
  max(now_time) FILTER (reason IS NULL) AS last_gift_ms
FROM ${checked_gift_lines}
GROUP BY file_name
