-- How often each dated row has each term that is no stop word.
SELECT row_id, term, count(*) AS term_count
FROM (
    SELECT row_id, unnest(regexp_extract_all({{clean_text}}, '[\pL\pN_]{2,}')) AS term
    FROM ({{dated_rows}})
)
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
