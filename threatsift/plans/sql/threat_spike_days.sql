WITH days AS (
    SELECT channel_id, ts::DATE AS day, count(*) AS high
    FROM ({{scored_matches}}) WHERE compound <= -0.5 GROUP BY ALL
)
SELECT *, coalesce(sum(high) OVER week_before, 0)::BIGINT AS previous_week
FROM days
WINDOW week_before AS (
    PARTITION BY channel_id ORDER BY day
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY high >= 3 AND 7 * high > 3 * previous_week
