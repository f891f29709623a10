SELECT pattern,
    count(ts) AS messages,
    count(DISTINCT channel_id) AS channels,
    count(*) FILTER (epoch_us(ts) < epoch_us(valid_from)) AS earlier_messages,
    min(ts) AS first_seen,
    max(ts) AS last_seen
FROM known_indicators
LEFT JOIN (SELECT DISTINCT *, lower({{stix_pattern}}) AS posted FROM ({{posted_indicators}}))
    ON posted = lower(pattern)
GROUP BY pattern
