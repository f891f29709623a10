SELECT row_id, ts, sender_id, lower(channel_name) AS channel_name, {{clean_text}} AS clean_text,
    scores.compound,
    CASE WHEN scores.compound <= -0.5 THEN 'High'
        WHEN scores.compound <= -0.2 THEN 'Medium' ELSE 'Low' END AS threat_level,
    found.urls, found.ips, found.hashes
FROM ({{dated_rows}})
JOIN ({{message_sentiment}}) scores USING (row_id)
JOIN ({{processor_iocs}}) found USING (row_id)
