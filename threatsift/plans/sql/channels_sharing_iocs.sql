WITH rare AS MATERIALIZED (
    FROM (SELECT DISTINCT kind, value, channel_id FROM ({{posted_indicators}}))
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
), counted AS (SELECT *, count(*) OVER (PARTITION BY channel_id) AS total FROM rare)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared,
    count(*) / (a.total + b.total - count(*)) AS jaccard
FROM counted a JOIN counted b USING (kind, value)
WHERE a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.total, b.total
HAVING shared >= 2
