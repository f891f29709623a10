SELECT handle, count(ts) > 0 AS resolved, count(ts) AS messages, max(ts) AS newest
FROM (SELECT DISTINCT {{link_handle}} AS handle FROM initial_links)
LEFT JOIN ({{latest_fetches}}) USING (handle)
WHERE handle IS NOT NULL
GROUP BY handle
