SELECT length(chat_text)::INTEGER AS text_length, sum(uses)::BIGINT AS message_count, count(*) AS distinct_count,
  first(chat_text ORDER BY uses DESC, chat_text) AS top_text, max(uses) AS top_count
FROM (SELECT chat_text, count(*) AS uses FROM chat_log WHERE chat_text IS NOT NULL GROUP BY chat_text)
GROUP BY ALL
