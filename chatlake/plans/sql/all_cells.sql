-- The cells of both stores.
SELECT 'chat' AS store, * FROM chat_cells UNION ALL SELECT 'gift', * FROM gift_cells
