WITH channels AS (
  SELECT user_id, coalesce(list_sort(list(DISTINCT bj_id) FILTER (chat_id IS NOT NULL)), []) AS chatted,
    coalesce(list_sort(list(DISTINCT bj_id) FILTER (gift_id IS NOT NULL)), []) AS gifted,
    list_sort(list(DISTINCT bj_id)) AS all_channels
  FROM ${all_records}
  WHERE user_id IS NOT NULL AND bj_id IS NOT NULL
  GROUP BY user_id
)
SELECT *, list_filter(all_channels, lambda channel: channel <> 'lanternmoth9') AS other_channels,
  gifted || chat_only AS gifted_first, all_channels[3:4] AS second_page
FROM (SELECT *, list_filter(chatted, lambda channel: NOT list_contains(gifted, channel)) AS chat_only FROM channels)
