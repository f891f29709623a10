WITH checks AS (
    SELECT row_id,
        (ts IS NULL)::BIGINT AS bad_date,
        (coalesce(channel_name, '') = '')::BIGINT AS no_channel,
        coalesce(isnan(compound) OR abs(compound) > 1, true)::BIGINT AS bad_score,
        len([entry FOR entry IN origins IF NOT regexp_matches(entry, '^https?://')]) AS bad_url,
        len([entry FOR entry IN addresses IF NOT ({{is_address}})]) AS bad_ip,
        len([entry FOR entry IN digests
            IF length(entry) NOT IN (32, 40, 64) OR regexp_matches(entry, '[^[:xdigit:]]')])
            AS bad_hash
    FROM ({{unpacked_rows}})
)
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE row_id) INTO NAME problem VALUE entries)
WHERE entries > 0
