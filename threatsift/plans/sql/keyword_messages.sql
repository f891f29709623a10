SELECT channel_id, message_id, fetched_at,
    coalesce(nullif(sender_id, 0)::VARCHAR, 'Unknown') AS sender_id,
    strftime(ts, '%Y-%m-%d %H:%M:%S') AS date_text,
    message, channel_name
FROM ({{fetches}})
WHERE is_match
