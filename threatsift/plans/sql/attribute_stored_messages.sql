WITH periods AS MATERIALIZED (
    SELECT *, coalesce(nullif(channel_title, ''), channel_id::VARCHAR) AS name
    FROM ({{channel_title_history}})
), matching AS (
    SELECT row_id, channel_id,
        (version = 1 OR valid_from <= ts) AND (valid_to IS NULL OR ts < valid_to) AS covers
    FROM ({{dated_rows}}) LEFT JOIN periods ON lower(name) = lower(channel_name)
    QUALIFY covers IS NOT DISTINCT FROM bool_or(covers) OVER (PARTITION BY row_id)
), counted AS (
    SELECT row_id, count(DISTINCT channel_id) AS candidates, bool_or(covers) AS covers,
        if(candidates = 1, min(channel_id), NULL) AS channel_id
    FROM matching GROUP BY row_id
)
SELECT row_id,
    CASE WHEN candidates = 0 THEN 'unknown' WHEN candidates > 1 THEN 'ambiguous'
        WHEN covers THEN 'at_time' ELSE 'other_time' END AS status,
    candidates, channel_id, name AS current_name
FROM counted LEFT JOIN (FROM periods WHERE valid_to IS NULL) USING (channel_id)
