SELECT * FROM nick_index WHERE regexp_matches(user_nick, '(^|[^\p{L}\p{Nd}])[Vv][Ee][Ll][Uu]($|[^\p{L}\p{Nd}])')
