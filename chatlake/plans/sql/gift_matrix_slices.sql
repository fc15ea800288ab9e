WITH totals AS ${donor_totals}
SELECT 'user' AS axis, user_id AS slice_id, list({'other_id': bj_id, 'balloons': balloons} ORDER BY bj_id) AS entries
FROM totals
GROUP BY user_id
UNION ALL
SELECT 'broadcaster', bj_id, list({'other_id': user_id, 'balloons': balloons} ORDER BY user_id) FROM totals GROUP BY bj_id
