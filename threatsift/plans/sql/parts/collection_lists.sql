-- The message's three indicator lists by the rules of collection.
regexp_extract_all(coalesce(message, ''), 'https?://([-\pL\pN_.]|%[\p{Nd}a-fA-F]{2})+') AS origins,
[entry FOR entry IN {{dotted_quads}} IF {{is_address}}]
    || regexp_extract_all(coalesce(message, ''), '([[:xdigit:]]{1,4}:){7}[[:xdigit:]]{1,4}')
    AS addresses,
flatten([[digest FOR digest IN {{hash_words}} IF length(digest) = size] FOR size IN [32, 40, 64]])
    AS digests
