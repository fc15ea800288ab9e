SELECT axis, slice_id, page_no, entries[page_no * 20 + 1:page_no * 20 + 20] AS entries
FROM (SELECT *, unnest(range((len(entries) + 19) // 20)) AS page_no FROM ${gift_matrix_slices})
