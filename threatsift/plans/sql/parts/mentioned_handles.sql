-- The distinct handles that the message mentions.
list_distinct([lower(name) FOR name IN
    regexp_extract_all(message, '@([a-zA-Z][\pL\pN_]{3,30}[a-zA-Z\p{Nd}])', 1)
    || regexp_extract_all(message, 't\.example/([a-zA-Z][\pL\pN_]{3,30}[a-zA-Z\p{Nd}])', 1)
    || regexp_extract_all(message, 'links\.example/([a-zA-Z][\pL\pN_]{3,30}[a-zA-Z\p{Nd}])', 1)])
