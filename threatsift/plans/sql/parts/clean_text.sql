-- The message without links and symbols, lowercased and trimmed.
regexp_replace(
    lower(regexp_replace(coalesce(message, ''),
        '(http|www)[^\p{Z}\t-\r\x1c-\x1f\x85]+|[^\pL\pN_\p{Z}\t-\r\x1c-\x1f\x85]', '', 'g')),
    '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')
