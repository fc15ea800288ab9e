SELECT user_id, count(*) AS entry_count,
  (SELECT count(*) FROM chat_cells WHERE qualifier = user_id) AS chat_cell_count,
  (SELECT count(*) FROM gift_cells WHERE qualifier = user_id) AS gift_cell_count
FROM nick_index
WHERE user_id IN (SELECT user_id FROM nick_index JOIN nick_requests USING (user_nick))
GROUP BY user_id
