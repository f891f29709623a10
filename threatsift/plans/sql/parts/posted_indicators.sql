-- One row per occurrence of a lowercased indicator in a latest fetch.
SELECT channel_id, message_id, ts, found.kind, lower(found.value) AS value
FROM (
    SELECT channel_id, message_id, ts, unnest({{typed_entries}}) AS found
    FROM (SELECT *, {{collection_lists}} FROM ({{latest_fetches}}))
)
