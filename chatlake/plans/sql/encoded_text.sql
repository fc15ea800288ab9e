-- An expression: the column chat_text in modified UTF-8, as hex.
coalesce(array_to_string(list_transform(regexp_extract_all(chat_text, '(?s).'), lambda c:
  CASE WHEN c = chr(0) THEN 'C080'
       WHEN unicode(c) < 65536 THEN hex(c)
       ELSE array_to_string(list_transform(
         [55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024],
         lambda unit: printf('%X%X%X', 224 + unit // 4096, 128 + unit // 64 % 64, 128 + unit % 64)), '') END), ''), '')
