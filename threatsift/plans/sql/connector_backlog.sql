SELECT connector_id, handle AS channel,
    count(ts) FILTER (is_due) AS messages,
    min(ts) FILTER (is_due) AS oldest,
    max(ts) FILTER (is_due) AS newest
FROM (
    SELECT connector_id, handle, ts, {{is_due}} AS is_due
    FROM ({{subscriptions}}) LEFT JOIN ({{latest_fetches}}) USING (handle)
)
GROUP BY connector_id, handle
