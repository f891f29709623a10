WITH texts AS (SELECT row_id AS id, message FROM stored_messages),
base_words AS (FROM lexicon WHERE kind = 'base')
SELECT id AS row_id, neg, neu, pos, compound FROM ({{text_scores}})
