SELECT channel_id,
    count(*) AS fetches,
    max(ts) AS newest_ts,
    max(message_id) AS highest_message_id,
    max(fetched_at) AS last_fetched,
    count(*) FILTER (date_diff('second', ts, fetched_at) > 86400) AS late_fetches,
    max(date_diff('second', ts, fetched_at)) AS max_delay_seconds
FROM ({{fetches}})
GROUP BY channel_id
