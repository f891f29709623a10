WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([source, target]) AS a, unnest([target, source]) AS b
    FROM ({{mention_edges}}) WHERE resolved
), connected(handle, other) AS (
    SELECT DISTINCT handle, handle FROM ({{latest_fetches}})
    UNION
    SELECT handle, b FROM connected JOIN edges ON other = a
)
SELECT handle, min(other) AS network, count(*) AS channels FROM connected GROUP BY handle
