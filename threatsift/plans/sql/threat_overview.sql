SELECT count(*) AS total_messages,
    count(DISTINCT channel_name) AS unique_channels,
    coalesce(min(ts)::DATE::VARCHAR, 'Unknown') AS date_start,
    coalesce(max(ts)::DATE::VARCHAR, 'Unknown') AS date_end,
    {{level_counts}},
    coalesce(sum(url_count), 0)::BIGINT AS total_urls,
    coalesce(sum(ip_count), 0)::BIGINT AS total_ips,
    coalesce(sum(hash_count), 0)::BIGINT AS total_hashes,
    (SELECT coalesce(string_agg(channel_name || ': ' || messages, chr(10) ORDER BY rank), '')
        FROM ({{channel_statistics}}) WHERE rank <= 10) AS top_channels
FROM ({{report_facts}})
