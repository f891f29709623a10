SELECT entry AS candidate,
    if(contains(entry, ':'), 'ipv6', 'ipv4') AS family,
    ({{is_address}}) AS is_valid,
    count(*) AS occurrences,
    count(DISTINCT (channel_id, message_id)) AS messages
FROM (
    SELECT channel_id, message_id, unnest({{dotted_quads}}
        || regexp_extract_all(message, '([[:xdigit:]]{1,4}:){7}[[:xdigit:]]{1,4}')) AS entry
    FROM ({{latest_fetches}})
)
GROUP BY entry
