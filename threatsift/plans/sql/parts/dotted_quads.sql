-- The message's IPv4 candidates. Words are bracketed first, since \b knows only ASCII here.
[translate(quad, '<>', '') FOR quad IN regexp_extract_all(
    regexp_replace(translate(coalesce(message, ''), '<>', '  '), '[\pL\pN_]+', '<\0>', 'g'),
    '<\p{Nd}{1,3}>(\.<\p{Nd}{1,3}>){3}')]
