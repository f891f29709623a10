WITH fetches AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({{fetches}})),
texts AS (SELECT id, message FROM fetches),
base_words AS (
    SELECT token, arg_max(valence, kind = 'security') AS valence
    FROM lexicon WHERE kind IN ('base', 'security') GROUP BY token
)
SELECT channel_id, message_id, fetched_at, neg, neu, pos, compound
FROM fetches JOIN ({{text_scores}}) USING (id)
