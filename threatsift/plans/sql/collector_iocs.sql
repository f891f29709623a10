SELECT channel_id, message_id, fetched_at,
    coalesce(array_to_string(origins, ','), '') AS urls,
    coalesce(array_to_string(addresses, ','), '') AS ip_addresses,
    coalesce(array_to_string(digests, ','), '') AS hashes
FROM (SELECT *, {{collection_lists}} FROM ({{fetches}}))
