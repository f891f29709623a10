SELECT row_id,
    coalesce(array_to_string(regexp_extract_all(message, 'https?://[!$-_a-z]+'), ' '), '') AS urls,
    coalesce(array_to_string({{dotted_quads}}, ' '), '') AS ips,
    coalesce(array_to_string({{hash_words}}, ' '), '') AS hashes
FROM stored_messages
