SELECT row_number() OVER (ORDER BY cleaned.compound, row_id)::INT AS rank,
    row_id, left(message, 500) AS message, cleaned.channel_name AS channel, date_text,
    cleaned.compound AS sentiment_score, cleaned.urls, cleaned.ips, cleaned.hashes
FROM ({{clean_messages}}) cleaned JOIN stored_messages USING (row_id)
WHERE threat_level = 'High'
QUALIFY rank <= 5
