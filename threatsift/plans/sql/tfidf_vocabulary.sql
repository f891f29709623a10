SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_count,
    ln((SELECT 1 + count(*) FROM ({{dated_rows}})) / (1 + count(*))) + 1 AS idf
FROM ({{document_terms}})
GROUP BY term
ORDER BY total_count DESC, term
LIMIT 1000
