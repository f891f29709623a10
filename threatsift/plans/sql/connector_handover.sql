WITH versions AS (
    SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY channel_id, message_id) AS is_latest
    FROM ({{fetches}})
)
SELECT connector_id, channel_id, message_id, handle AS channel, text AS description,
    ts AS valid_from, if(bool_or(is_latest), 'poll', 'stream') AS sent_by
FROM versions JOIN ({{subscriptions}}) USING (handle)
WHERE {{is_due}}
GROUP BY connector_id, channel_id, message_id, handle, text, ts
