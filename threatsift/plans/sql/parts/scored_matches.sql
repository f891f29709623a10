-- The latest fetches that are keyword matches, with their security-aware score.
SELECT * FROM ({{latest_fetches}})
JOIN (SELECT DISTINCT channel_id, message_id, fetched_at, compound FROM ({{security_sentiment}}))
    USING (channel_id, message_id, fetched_at)
WHERE is_match
