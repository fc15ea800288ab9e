WITH weeks AS (
  SELECT DISTINCT bj_id, user_id, date_trunc('week', epoch_ms(time_ms))::DATE AS monday
  FROM ${all_records}
  WHERE bj_id IS NOT NULL AND user_id IS NOT NULL AND time_ms IS NOT NULL
), cohorts AS (
  SELECT bj_id, user_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY bj_id, min(monday)) AS cohort_size
  FROM weeks
  GROUP BY bj_id, user_id
)
SELECT bj_id, cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_offset, count(*) AS active_count,
  count(*) / min(cohort_size) AS retention
FROM weeks JOIN cohorts USING (bj_id, user_id)
GROUP BY ALL
