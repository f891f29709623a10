WITH judged AS MATERIALIZED (
    SELECT channel_id, message_id, is_match, compound <= -0.5 AS is_high,
        CASE WHEN handle NOT IN (SELECT handle FROM ({{discover_channels}}) WHERE depth < 2)
                THEN 'not_reached'
            WHEN recency > 1000 THEN 'too_old'
            WHEN coalesce(text, '') = '' THEN 'no_text'
            WHEN NOT is_match THEN 'no_keyword'
            ELSE 'collected' END AS outcome
    FROM ({{ranked_fetches}})
    JOIN (SELECT DISTINCT channel_id, message_id, fetched_at, compound FROM ({{security_sentiment}}))
        USING (channel_id, message_id, fetched_at)
), held AS (
    SELECT DISTINCT channel_id, outcome, kind, value,
        bool_or(outcome = 'collected') OVER (PARTITION BY kind, value) AS is_caught
    FROM judged JOIN ({{posted_indicators}}) USING (channel_id, message_id)
), found AS (
    SELECT channel_id, outcome, count(*) AS total, count(*) FILTER (NOT is_caught) AS missed
    FROM held GROUP BY channel_id, outcome
)
SELECT channel_id, outcome, count(*) AS messages, count(*) FILTER (is_match) AS matches,
    count(*) FILTER (is_high) AS high,
    coalesce(max(total), 0) AS indicators, coalesce(max(missed), 0) AS missed_indicators
FROM judged LEFT JOIN found USING (channel_id, outcome)
GROUP BY channel_id, outcome
