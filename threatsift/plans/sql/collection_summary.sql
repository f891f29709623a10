SELECT count(*) AS total_messages,
    count(DISTINCT channel_name) AS unique_channels,
    min(ts)::VARCHAR AS date_start,
    max(ts)::VARCHAR AS date_end,
    count(*) FILTER (compound <= -0.5) AS high,
    count(*) FILTER (compound > -0.5 AND compound < -0.2) AS medium,
    count(*) FILTER (compound >= -0.2 AND NOT isnan(compound)) AS low,
    sum(if(urls != '', len(string_split(urls, ',')), 0))::BIGINT AS total_urls,
    sum(if(ip_addresses != '', len(string_split(ip_addresses, ',')), 0))::BIGINT AS total_ips,
    sum(if(hashes != '', len(string_split(hashes, ',')), 0))::BIGINT AS total_hashes
FROM ({{unpacked_rows}})
HAVING count(*) > 0
