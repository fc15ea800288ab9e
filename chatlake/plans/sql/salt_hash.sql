-- An expression: the base-31 hash of the UTF-16 code units of the column salted_text, cut to 31 bits.
list_reduce(
  list_prepend(0::BIGINT, flatten(list_transform(regexp_extract_all(salted_text, '(?s).'), lambda c:
    CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
         ELSE [55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024] END))),
  lambda total, unit: (31 * total + unit) % 4294967296) % 2147483648
