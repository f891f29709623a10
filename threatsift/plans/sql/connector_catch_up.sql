SELECT connector_id, channel_id, message_id, handle AS channel, text AS description,
    ts AS valid_from, NOT {{is_due}} AS caught_up
FROM ({{latest_fetches}}) JOIN ({{subscriptions}}) USING (handle)
WHERE {{is_due}} OR epoch_us(fetched_at) > last_run * 1000000
