SELECT kind, value,
    count(*) AS occurrences,
    count(DISTINCT (channel_id, message_id)) AS messages,
    count(DISTINCT channel_id) AS channels,
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    first(channel_id ORDER BY ts, channel_id) AS first_channel_id
FROM ({{posted_indicators}})
GROUP BY kind, value
