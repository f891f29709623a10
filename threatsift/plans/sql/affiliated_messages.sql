SELECT channel_id, message_id, handle AS channel, depth, channel_name,
    source_title AS affiliated_channel
FROM ({{ranked_fetches}}) JOIN ({{discover_channels}}) USING (handle)
WHERE was_read AND recency <= 1000 AND is_match
