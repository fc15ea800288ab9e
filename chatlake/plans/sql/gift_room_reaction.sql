SELECT gift_id, balloon_num, count(*) FILTER (chat_s - gift_s BETWEEN -20 AND -1) AS before_count,
  count(*) FILTER (chat_s - gift_s BETWEEN 1 AND 20) AS after_count
FROM ${placed_gifts} AS gift LEFT JOIN ${placed_messages} AS chat
  ON gift.bj_id = chat.bj_id AND gift.b_start_time = chat.b_start_time AND gift.user_id <> chat.user_id
GROUP BY ALL
