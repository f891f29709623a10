WITH weights AS MATERIALIZED ({{tfidf_weights}}), representatives AS (
    SELECT min(row_id) AS row_id, count(*) AS copies
    FROM (SELECT row_id, list({t: term, n: term_count} ORDER BY term) AS bag FROM weights GROUP BY 1)
    GROUP BY bag
), vectors AS (FROM weights JOIN representatives USING (row_id))
SELECT a.row_id AS row_a, b.row_id AS row_b, sum(a.weight * b.weight) AS cosine,
    a.copies AS copies_a, b.copies AS copies_b
FROM vectors a JOIN vectors b ON a.term = b.term AND a.row_id < b.row_id
GROUP BY ALL
HAVING cosine >= 0.955
