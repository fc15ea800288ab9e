-- An expression: the text whose modified UTF-8 is the column text_hex, or null if there is none.
CASE WHEN regexp_full_match(text_hex,
  '(0[1-9A-F]|[1-7].|C080|(C[2-9A-F]|D.|E0[AB].|E[1-9ABCEF][89AB].|ED[89].|EDA.[89AB].EDB.)[89AB].)*')
THEN coalesce(array_to_string(list_transform(regexp_extract_all(text_hex, '[0-7].|[CD]...|EDA.{9}|E.{5}'), lambda c:
  CASE WHEN c = 'C080' THEN chr(0)
       WHEN length(c) = 12 THEN chr(65536 + ('0x' || c[4:4])::INTEGER * 65536 + ('0x' || c[5:6])::INTEGER % 64 * 1024
                                    + ('0x' || c[10:10])::INTEGER * 64 + ('0x' || c[11:12])::INTEGER % 64)
       ELSE decode(unhex(c)) END), ''), '') END
