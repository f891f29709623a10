SELECT handle,
    count(*) FILTER (entry_kind = 'discovered') AS discoveries,
    bool_or(entry_kind = 'processed') AS processed,
    make_timestamp(epoch_us(min(logged_at))) AS first_logged,
    last(source_title ORDER BY logged_at, entry_id)
        FILTER (entry_kind = 'discovered' AND source_title != '') AS source_title
FROM (SELECT *, {{link_handle}} AS handle FROM crawl_log)
WHERE entry_kind IN ('discovered', 'processed') AND handle IS NOT NULL
GROUP BY handle
