WITH moves AS (
    SELECT
        CASE WHEN old.compound IS NULL OR isnan(old.compound) THEN 'Unscored'
            WHEN old.compound <= -0.5 THEN 'High'
            WHEN old.compound < -0.2 THEN 'Medium' ELSE 'Low' END AS stored_level,
        CASE WHEN new.compound <= -0.5 THEN 'High'
            WHEN new.compound <= -0.2 THEN 'Medium' ELSE 'Low' END AS new_level,
        count(*) AS messages
    FROM stored_messages old JOIN ({{message_sentiment}}) new USING (row_id)
    GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY stored_level) AS share FROM moves
