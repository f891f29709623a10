SELECT channel_id, message_id,
    row_number() OVER (PARTITION BY channel_id ORDER BY ts DESC, message_id DESC)::INT AS recency,
    channel, ts, text
FROM ({{latest_fetches}})
QUALIFY recency <= 10
