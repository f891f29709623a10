SELECT ['channel_month', 'channel', 'month', 'all'][grouping(channel_name, month) + 1] AS grain,
    channel_name, month, count(*) AS messages, {{level_counts}},
    sum(url_count + ip_count + hash_count)::BIGINT AS indicators
FROM (SELECT *, date_trunc('month', ts)::DATE AS month FROM ({{report_facts}}))
GROUP BY CUBE (channel_name, month)
HAVING count(*) > 0
