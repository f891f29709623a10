SELECT date_trunc('hour', ts) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (compound <= -0.5) AS high,
    count(*) FILTER (compound > -0.5 AND compound < -0.2) AS medium,
    count(*) FILTER (compound >= -0.2) AS low
FROM ({{scored_matches}})
GROUP BY hour_start
