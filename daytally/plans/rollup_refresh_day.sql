-- The four rollups of $report_date.
WITH events AS (
    SELECT * EXCLUDE (arrival) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts, subscriber_id, service_name,
                                                                    channel, action, amount) AS arrival
        FROM subscription_events
        WHERE ts IS NOT NULL AND CAST(ts AS DATE) = DATE '$report_date'
    ) WHERE arrival = 1
)
SELECT 'new_register' AS rollup, service_name AS name, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS created_at,
       count(*) AS quantity, CAST(NULL AS DECIMAL(38, 2)) AS revenue
FROM events WHERE lower(action) = 'register' GROUP BY ALL
UNION ALL
SELECT 'cancel', service_name, CAST(CAST(ts AS DATE) AS TIMESTAMP), count(*), NULL
FROM events WHERE lower(action) = 'cancel' GROUP BY ALL
UNION ALL
SELECT 'channel', channel, CAST(CAST(ts AS DATE) AS TIMESTAMP), count(*), NULL
FROM events WHERE lower(action) = 'register' AND channel IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'revenue', NULL, CAST(CAST(ts AS DATE) AS TIMESTAMP), count(DISTINCT subscriber_id), CAST(sum(amount) AS DECIMAL(38, 2))
FROM events WHERE amount IS NOT NULL GROUP BY ALL
