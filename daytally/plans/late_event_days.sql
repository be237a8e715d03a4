-- Event days touched by rows that arrived at or after $since.
SELECT CAST(ts AS DATE) AS day, count(*) AS n_rows, count(DISTINCT event_id) AS n_events
FROM subscription_events
WHERE ingested_at >= TIMESTAMP '$since' AND ts IS NOT NULL
GROUP BY ALL
