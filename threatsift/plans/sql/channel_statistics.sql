SELECT channel_name,
    row_number() OVER (ORDER BY count(*) DESC, channel_name) AS rank,
    count(*) AS messages,
    avg(compound) AS mean_compound,
    sum(url_count)::BIGINT AS url_count,
    sum(ip_count)::BIGINT AS ip_count,
    sum(hash_count)::BIGINT AS hash_count
FROM ({{report_facts}})
WHERE channel_name IS NOT NULL
GROUP BY channel_name
