WITH polls AS (
    SELECT channel_id, fetched_at, last(channel_title ORDER BY message_id) AS channel_title,
        row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC) AS polls_left
    FROM ({{fetches}}) GROUP BY channel_id, fetched_at
), starts AS (
    FROM polls
    QUALIFY [channel_title] IS DISTINCT FROM
        lag([channel_title]) OVER (PARTITION BY channel_id ORDER BY fetched_at)
)
SELECT channel_id, row_number() OVER history::INT AS version, channel_title,
    fetched_at AS valid_from,
    lead(fetched_at) OVER history AS valid_to,
    polls_left - lead(polls_left, 1, 0) OVER history AS polls
FROM starts
WINDOW history AS (PARTITION BY channel_id ORDER BY fetched_at)
