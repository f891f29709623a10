SELECT channel_id, message_id, unnest({{mentioned_handles}}) AS handle FROM ({{latest_fetches}})
