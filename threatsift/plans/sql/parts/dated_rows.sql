-- The stored rows that have a usable date.
SELECT *, {{stored_time}} AS ts FROM stored_messages WHERE ts IS NOT NULL
