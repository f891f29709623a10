WITH gaps AS (
    SELECT channel_id, ts,
        coalesce(ts - lag(ts) OVER (PARTITION BY channel_id ORDER BY ts) > INTERVAL 30 MINUTES, true)
            AS starts_burst
    FROM (SELECT DISTINCT channel_id, message_id, ts FROM ({{fetches}}) WHERE is_match)
)
SELECT channel_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS posts
FROM (
    SELECT *, sum(starts_burst::INT) OVER (PARTITION BY channel_id ORDER BY ts) AS burst FROM gaps
)
GROUP BY channel_id, burst
HAVING posts >= 3
