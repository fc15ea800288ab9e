WITH runs AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY chat_now, chat_id) AS place,
    place - row_number() OVER (PARTITION BY user_id, user_nick ORDER BY chat_now, chat_id) AS run
  FROM (SELECT DISTINCT chat_id, user_id, user_nick, chat_now FROM chat_log)
  WHERE user_id IS NOT NULL AND user_nick IS NOT NULL AND chat_now IS NOT NULL
)
SELECT user_id, row_number() OVER history AS period_no, user_nick, min(chat_now) AS first_ms, max(chat_now) AS last_ms,
  lead(min(chat_now)) OVER history AS replaced_ms, count(*) AS message_count
FROM runs
GROUP BY user_id, user_nick, run
WINDOW history AS (PARTITION BY user_id ORDER BY min(place))
