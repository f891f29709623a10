-- Each message as it was fetched last.
FROM ({{fetches}})
QUALIFY row_number() OVER (PARTITION BY channel_id, message_id ORDER BY fetched_at DESC) = 1
