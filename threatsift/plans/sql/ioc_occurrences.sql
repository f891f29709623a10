SELECT row_id, (generate_subscripts(entries, 1) - 1)::INT AS position,
    unnest(entries, recursive := true)
FROM (SELECT row_id, {{typed_entries}} AS entries FROM ({{unpacked_rows}}))
