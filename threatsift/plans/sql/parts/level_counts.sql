-- The three aggregates over threat_level.
count(*) FILTER (threat_level = 'High') AS high,
count(*) FILTER (threat_level = 'Medium') AS medium,
count(*) FILTER (threat_level = 'Low') AS low
