SELECT threat_level, count(row_id) AS messages
FROM (SELECT unnest(['High', 'Medium', 'Low']) AS threat_level)
LEFT JOIN ({{clean_messages}}) USING (threat_level)
GROUP BY threat_level
