SELECT lower(token) AS token,
    count(*) AS occurrences,
    count(DISTINCT row_id) AS messages,
    count(DISTINCT row_id) FILTER (compound <= -0.5) AS high_messages,
    sum(least(valence, 0)) AS negative_total,
    sum(greatest(valence, 0)) AS positive_total
FROM ({{sentiment_token_valences}}) JOIN ({{message_sentiment}}) USING (row_id)
GROUP BY lower(token)
