WITH readings AS (
  SELECT bj_id, b_start_time, time_ms, max(all_viewer) AS viewers,
    least(lead(time_ms) OVER (PARTITION BY bj_id, b_start_time ORDER BY time_ms), time_ms + 300000) AS until_ms
  FROM ${all_records}
  WHERE bj_id IS NOT NULL AND all_viewer >= 0 AND time_ms >= b_start_time AND time_ms BETWEEN 0 AND 253402300799999
  GROUP BY bj_id, b_start_time, time_ms
), parts AS (
  SELECT *, least(until_ms, hour_ms + 3600000) - greatest(time_ms, hour_ms) AS held_ms
  FROM (SELECT *, unnest(range(time_ms // 3600000 * 3600000, until_ms, 3600000)) AS hour_ms FROM readings)
)
SELECT bj_id, b_start_time, hour_ms, sum(held_ms)::BIGINT AS covered_ms, sum(held_ms * viewers)::BIGINT AS viewer_ms,
  viewer_ms / covered_ms AS average_viewers
FROM parts
GROUP BY bj_id, b_start_time, hour_ms
