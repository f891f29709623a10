SELECT channel, channel_id, channel_title, message_id, sender_id, ts, text, fetched_at
FROM ({{fetches}})
WHERE handle IN (SELECT {{link_handle}} FROM initial_links)
