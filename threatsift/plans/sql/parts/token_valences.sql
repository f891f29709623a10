-- Every token of texts(id, message) with its valence by base_words; null if it carries no tone.
WITH pieces AS (
    SELECT id, regexp_extract_all(message, '[^\p{Z}\t-\r\x1c-\x1f\x85]{2,}') AS pieces FROM texts
), tokens AS (
    SELECT id, generate_subscripts(pieces, 1) - 1 AS position,
        regexp_replace(unnest(pieces), replace(
            '^(?:MARK([^[:punct:]]{2,})|([^[:punct:]]{2,})MARK)$',
            'MARK', '(?:[-.!?,;:''"]|!!!?|\?\?\??|\?!\?!?|!\?!\??)'), '\1\2') AS token
    FROM pieces
), looked_up AS (
    SELECT tokens.*, base_words.valence AS base, booster.valence AS booster,
        regexp_matches(tokens.token, '\p{Lu}') AND NOT regexp_matches(tokens.token, '\p{Ll}')
            AS is_shouted,
        if(is_shouted AND NOT bool_and(is_shouted) OVER (PARTITION BY id), 0.733, 0) AS shout,
        if(base IS NULL, coalesce(booster.valence + shout, 0), 0) AS gain,
        if(base IS NULL AND (negator.token IS NOT NULL OR tokens.token ILIKE '%n''t%'), -0.74, 1)
            AS factor
    FROM tokens
    LEFT JOIN base_words ON base_words.token = lower(tokens.token)
    LEFT JOIN lexicon booster ON booster.kind = 'booster' AND booster.token = lower(tokens.token)
    LEFT JOIN lexicon negator ON negator.kind = 'negator' AND negator.token = lower(tokens.token)
), in_context AS (
    SELECT *,
        [lag(gain, 1, 0) OVER text, lag(gain, 2, 0) OVER text, lag(gain, 3, 0) OVER text] AS gains,
        [lag(factor, 1, 1) OVER text, lag(factor, 2, 1) OVER text, lag(factor, 3, 1) OVER text]
            AS factors,
        min(if(lower(token) = 'but', position, NULL)) OVER (PARTITION BY id) AS but
    FROM looked_up
    WINDOW text AS (PARTITION BY id ORDER BY position)
), turns AS (
    SELECT *,
        if(booster IS NULL, base + if(base > 0, 1, -1) * shout, NULL) AS own,
        (own + if(own > 0, 1, -1) * gains[1]) * factors[1] AS after_one,
        (after_one + if(after_one > 0, 1, -1) * gains[2] * 0.95) * factors[2] AS after_two,
        (after_two + if(after_two > 0, 1, -1) * gains[3] * 0.9) * factors[3] AS after_three
    FROM in_context
)
SELECT id, position, token,
    first(after_three) OVER (PARTITION BY id, token ORDER BY position)
        * CASE WHEN position < but THEN 0.5 WHEN position > but THEN 1.5 ELSE 1 END AS valence
FROM turns
