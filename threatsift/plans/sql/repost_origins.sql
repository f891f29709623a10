WITH posts AS (
    SELECT *, min({ts: ts, channel_id: channel_id, message_id: message_id})
        OVER (PARTITION BY clean_text) AS origin
    FROM (SELECT *, {{clean_text}} AS clean_text FROM ({{latest_fetches}}) WHERE is_match)
    WHERE clean_text != ''
)
SELECT min(origin).channel_id AS channel_id, min(origin).message_id AS message_id, clean_text,
    count(*) AS messages,
    count(DISTINCT posts.channel_id) AS channels,
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    min(epoch_us(ts) - epoch_us(origin.ts)) FILTER (posts.channel_id != origin.channel_id)
        // 1000000 AS seconds_to_spread
FROM posts
GROUP BY clean_text
HAVING channels >= 2
