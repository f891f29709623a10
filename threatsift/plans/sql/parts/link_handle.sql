-- The handle that link stands for.
lower(nullif(regexp_extract(link,
    '^[\p{Z}\t-\r\x1c-\x1f\x85]*(?:@|https://(?:t|links)\.example/(?s:.*/)?)?'
    || '([a-zA-Z][\pL\pN_]{3,30}[a-zA-Z\p{Nd}])[\p{Z}\t-\r\x1c-\x1f\x85]*$', 1), ''))
