-- One row per connector and handle that it lists.
SELECT DISTINCT connector_id, last_run,
    lower(regexp_replace(entry,
        '^[\p{Z}\t-\r\x1c-\x1f\x85]*@?|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS handle
FROM (SELECT *, unnest(string_split(channels, ',')) AS entry FROM connectors)
WHERE handle != ''
