WITH hits AS (
    SELECT keyword, date_trunc('week', ts)::DATE AS week, channel_id,
        count(*) OVER (PARTITION BY channel_id, message_id) = 1 AS is_sole
    FROM ({{latest_fetches}})
    JOIN (SELECT DISTINCT lower(keyword) AS keyword FROM watch_keywords)
        ON text != '' AND contains(lower(text), keyword)
), weeks AS (
    SELECT keyword, week, count(*) AS messages, count(DISTINCT channel_id) AS channels,
        count(*) FILTER (is_sole) AS sole_matches
    FROM hits GROUP BY keyword, week
)
SELECT weeks.*, coalesce(earlier.messages, 0) AS previous_messages
FROM weeks
LEFT JOIN weeks earlier ON earlier.keyword = weeks.keyword AND earlier.week = weeks.week - 7
