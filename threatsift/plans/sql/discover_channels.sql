WITH RECURSIVE latest AS MATERIALIZED ({{ranked_fetches}}),
mentions AS MATERIALIZED (
    SELECT handle AS source, unnest({{mentioned_handles}}) AS target,
        channel_name, ts, channel_id, message_id
    FROM latest WHERE recency <= 1000 AND is_match
), walks(handle, depth) AS (
    SELECT {{link_handle}}, 0 FROM initial_links
    UNION SELECT target, depth + 1 FROM walks JOIN mentions ON handle = source WHERE depth < 2
), depths AS (
    SELECT handle, min(depth) AS depth FROM walks WHERE handle IS NOT NULL GROUP BY handle
), leads AS (
    SELECT target AS handle, depth + 1 AS depth,
        last(channel_name ORDER BY ts, channel_id, message_id) AS source_title
    FROM mentions JOIN depths ON source = depths.handle
    GROUP BY target, depths.depth
)
SELECT handle, depth, handle IN (SELECT handle FROM latest) AS resolved,
    handle IN (SELECT handle FROM latest) AND depth < 2 AS was_read, source_title
FROM depths LEFT JOIN leads USING (handle, depth)
