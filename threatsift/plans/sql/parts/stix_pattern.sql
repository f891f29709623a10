-- The STIX pattern of kind and value.
'[' || CASE kind
    WHEN 'url' THEN 'url:value'
    WHEN 'hash' THEN 'file:hashes.'''
        || CASE length(value) WHEN 32 THEN 'MD5' WHEN 40 THEN 'SHA-1' ELSE 'SHA-256' END || ''''
    ELSE kind || '-addr:value' END
|| ' = ''' || regexp_replace(value, '[\\'']', '\\\0', 'g') || ''']'
