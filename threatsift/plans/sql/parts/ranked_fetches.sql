-- Each message as it was fetched last, with its place among its channel's newest.
SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY ts DESC, message_id DESC) AS recency
FROM ({{latest_fetches}})
