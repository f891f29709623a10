-- The four scores of each of texts(id, message), by base_words.
WITH tallies AS (
    SELECT id,
        coalesce(sum(valence), 0) AS total,
        sum(if(valence > 1e-9, valence + 1, 0)) AS positive,
        sum(if(valence < -1e-9, 1 - valence, 0)) AS negative,
        count(token) FILTER (abs(coalesce(valence, 0)) <= 1e-9) AS neutral,
        coalesce(any_value(len(regexp_extract_all(message, '!'))), 0) AS exclamations,
        coalesce(any_value(len(regexp_extract_all(message, '\?'))), 0) AS questions
    FROM (FROM texts UNION ALL BY NAME FROM ({{token_valences}}))
    GROUP BY id
), weighed AS (
    SELECT id, neutral,
        0.292 * least(exclamations, 4)
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END
            AS bonus,
        if(abs(total) > 1e-9, total + sign(total) * bonus, 0) AS tone,
        positive + if(positive > negative + 1e-9, bonus, 0) AS up,
        negative + if(negative > positive + 1e-9, bonus, 0) AS down,
        greatest(up + down + neutral, 1) AS weight
    FROM tallies
)
SELECT id, down / weight AS neg, neutral / weight AS neu, up / weight AS pos,
    round(tone / sqrt(tone * tone + 15), 4) AS compound
FROM weighed
