-- The cleaned rows with the lengths of their indicator lists.
SELECT *, len(regexp_extract_all(urls, '[^ ]+')) AS url_count,
    len(regexp_extract_all(ips, '[^ ]+')) AS ip_count,
    len(regexp_extract_all(hashes, '[^ ]+')) AS hash_count
FROM ({{clean_messages}})
