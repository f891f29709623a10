SELECT row_id, term, term_count,
    term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY row_id)) AS weight
FROM ({{document_terms}}) JOIN ({{tfidf_vocabulary}}) USING (term)
