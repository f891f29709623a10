WITH linked AS (
    SELECT date_trunc('month', ts)::DATE AS month,
        rtrim(split_part(value, '://', 2), '.') AS host,
        count(DISTINCT (channel_id, message_id)) AS messages,
        count(DISTINCT channel_id) AS channels
    FROM ({{posted_indicators}})
    WHERE kind = 'url' AND host != ''
    GROUP BY month, host
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY messages DESC, host)::INT AS rank,
    host, messages, channels
FROM linked
QUALIFY rank <= 10
