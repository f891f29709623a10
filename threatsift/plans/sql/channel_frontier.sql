SELECT handle, count(ts) > 0 AS resolved, count(ts) AS messages, max(ts) AS newest,
    handle = min(handle) OVER () AS is_next
FROM ({{channel_registry}}) LEFT JOIN ({{latest_fetches}}) USING (handle)
WHERE NOT processed
GROUP BY handle
