SELECT mentioned AS handle, min(ts) AS first_seen, max(ts) AS last_seen,
    last(channel_name ORDER BY fetched_at, channel_id, message_id) AS source_title
FROM (SELECT *, unnest({{mentioned_handles}}) AS mentioned FROM ({{fetches}}) WHERE is_match)
WHERE mentioned NOT IN (SELECT handle FROM ({{channel_registry}}))
GROUP BY mentioned
