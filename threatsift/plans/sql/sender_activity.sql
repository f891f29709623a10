SELECT sender_id,
    count(*) AS messages,
    count(*) FILTER (compound <= -0.5) AS high,
    count(DISTINCT channel_id) AS channels,
    first(channel_id ORDER BY posts DESC, channel_id) AS main_channel_id,
    min(ts) AS first_seen,
    max(ts) AS last_seen
FROM (
    SELECT *, count(*) OVER (PARTITION BY sender_id, channel_id) AS posts FROM ({{scored_matches}})
)
WHERE sender_id != 0
GROUP BY sender_id
