-- Whether entry is a valid IP address.
regexp_full_match(entry || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
    OR regexp_full_match(entry, '([[:xdigit:]]{1,4}:){7}[[:xdigit:]]{1,4}')
