WITH earlier AS (
  SELECT user_id, bj_id, max(now_time) AS old_ms
  FROM gift_log
  WHERE user_id IS NOT NULL AND bj_id IS NOT NULL AND now_time IS NOT NULL
  GROUP BY ALL
), newer AS (
  SELECT user_id, bj_id, max(now_time) AS new_ms FROM ${ingest_gift_lines} GROUP BY ALL
)
SELECT user_id,
  coalesce(list({'bj_id': bj_id, 'last_gift_s': ms // 1000} ORDER BY bj_id) FILTER (ms >= 1684108800000), []) AS entries,
  count(*) FILTER (ms < 1684108800000) AS removed_count
FROM (SELECT user_id, bj_id, coalesce(new_ms, old_ms) AS ms FROM earlier FULL JOIN newer USING (user_id, bj_id))
GROUP BY user_id
