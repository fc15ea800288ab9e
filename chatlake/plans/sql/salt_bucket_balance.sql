WITH broadcasts AS (
  SELECT bj_id || '^' || b_start_time AS salted_text, count(*) AS records
  FROM chat_log
  WHERE bj_id IS NOT NULL AND b_start_time IS NOT NULL
  GROUP BY bj_id, b_start_time
), buckets AS (
  SELECT bucket_count, unnest(range(bucket_count))::INTEGER AS bucket FROM (VALUES (5), (16), (256)) AS choice(bucket_count)
)
SELECT bucket_count, bucket, coalesce(sum(records), 0)::BIGINT AS record_count, count(records) AS broadcast_count
FROM buckets LEFT JOIN (SELECT records, ${salt_hash} AS hashed FROM broadcasts) ON hashed % bucket_count = bucket
GROUP BY ALL
