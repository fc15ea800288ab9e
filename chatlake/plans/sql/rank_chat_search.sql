WITH messages AS (
  SELECT *, regexp_extract_all(
    translate(chat_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\p{L}\p{Nd}]+') AS words
  FROM (SELECT DISTINCT chat_id, bj_id, user_id, chat_text FROM chat_log)
), sized AS (
  SELECT *, len(words) AS size, count(*) OVER () AS total, avg(len(words)) OVER () AS mean FROM messages WHERE len(words) > 0
), hits AS (
  SELECT chat_id, bj_id, user_id, chat_text, size, total, mean, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
  FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM sized)
  WHERE word IN ('wuhu', 'velu', 'ㅋㅋㅋ')
  GROUP BY chat_id, bj_id, user_id, chat_text, size, total, mean, word
)
SELECT chat_id, bj_id, user_id, chat_text, count(*)::INTEGER AS matched_words,
  sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))) AS score
FROM hits
GROUP BY chat_id, bj_id, user_id, chat_text
