WITH counts AS (
    SELECT term, count(*) FILTER (is_match) AS matched, count(*) FILTER (NOT is_match) AS missed,
        count(*) FILTER (is_match) / count(*) AS share
    FROM (
        SELECT is_match,
            unnest(list_distinct(regexp_extract_all({{clean_text}}, '[\pL\pN_]{2,}'))) AS term
        FROM ({{latest_fetches}})
    )
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY term
)
SELECT row_number() OVER (ORDER BY share DESC, matched DESC, term)::INT AS rank, *
FROM counts
WHERE matched >= 5 AND missed >= 1
QUALIFY rank <= 100
