SELECT 'chat' AS source, file_name, line_no, coalesce(reason, 'text_too_long') AS reason, raw_line
FROM ${checked_chat_lines} AS line
WHERE line.reason IS NOT NULL OR length(${encoded_text}) > 2 * 65535
UNION ALL
SELECT 'gift', file_name, line_no, reason, raw_line FROM ${checked_gift_lines} WHERE reason IS NOT NULL
