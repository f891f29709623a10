-- The time in date_text, if it is real and written in the stored format.
CASE WHEN strftime(try_strptime(date_text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = date_text
    THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') END
