WITH accepted AS (
  SELECT 'chat' AS source, b_start_time, user_id, user_nick, strlen(chat_text) AS measure,
    row_number() OVER (PARTITION BY bj_id, b_start_time, user_id, chat_now ORDER BY file_name, line_no) = 1 AS exported
  FROM ${ingest_chat_lines} WHERE length(${encoded_text}) <= 2 * 65535
  UNION ALL
  SELECT 'gift', b_start_time, user_id, user_nick, balloon_num,
    row_number() OVER (PARTITION BY bj_id, b_start_time, user_id, now_time ORDER BY file_name DESC, line_no DESC) = 1
  FROM ${ingest_gift_lines}
)
SELECT source, b_start_time, count(*) AS line_count, count(*) FILTER (exported) AS cell_count,
  count(DISTINCT (user_id, user_nick)) AS entry_count, cell_count AS export_count,
  (sum(measure) FILTER (exported))::BIGINT AS export_total
FROM accepted
GROUP BY source, b_start_time
