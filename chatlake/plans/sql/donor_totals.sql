-- What each user gave each broadcaster.
SELECT bj_id, user_id, sum(balloon_num)::BIGINT AS balloons
FROM (SELECT DISTINCT * FROM gift_log)
WHERE bj_id IS NOT NULL AND user_id IS NOT NULL AND balloon_num IS NOT NULL
GROUP BY ALL
