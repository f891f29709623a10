SELECT ts::DATE AS day, count(*) AS messages, avg(compound) AS mean_compound
FROM ({{clean_messages}})
GROUP BY day
