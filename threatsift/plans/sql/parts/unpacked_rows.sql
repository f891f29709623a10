-- The stored rows with their time, if any, and their lists unpacked.
SELECT *, {{stored_time}} AS ts,
    [entry FOR entry IN string_split(coalesce(urls, ''), ',') IF entry != ''] AS origins,
    [entry FOR entry IN string_split(coalesce(ip_addresses, ''), ',') IF entry != ''] AS addresses,
    [entry FOR entry IN string_split(coalesce(hashes, ''), ',') IF entry != ''] AS digests
FROM stored_messages
