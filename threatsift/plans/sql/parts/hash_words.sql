-- The message's hashes, in text order.
[word FOR word IN regexp_extract_all(coalesce(message, ''), '[\pL\pN_]+')
    IF length(word) IN (32, 40, 64) AND regexp_full_match(word, '[[:xdigit:]]+')]
