WITH latest AS ({{latest_fetches}})
SELECT source, target, count(*) AS messages, min(ts) AS first_seen, max(ts) AS last_seen,
    target IN (SELECT handle FROM latest) AS resolved
FROM (
    SELECT handle AS source, unnest({{mentioned_handles}}) AS target, ts FROM latest WHERE is_match
)
GROUP BY source, target
