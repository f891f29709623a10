-- Every fetch, with times in UTC and with whether it is a keyword match.
SELECT * REPLACE (
        make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(fetched_at)) AS fetched_at),
    lower(channel) AS handle,
    text AS message,
    coalesce(nullif(channel_title, ''), channel_id::VARCHAR) AS channel_name,
    EXISTS (FROM watch_keywords WHERE text != '' AND contains(lower(text), lower(keyword)))
        AS is_match
FROM raw_messages
