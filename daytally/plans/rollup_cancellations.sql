-- Cancel events per service and day.
WITH events AS (
    SELECT * EXCLUDE (arrival) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts, subscriber_id, service_name,
                                                                    channel, action, amount) AS arrival
        FROM subscription_events
        WHERE ts IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '$start' AND DATE '$end'
    ) WHERE arrival = 1
)
SELECT service_name, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS created_at, count(*) AS quantity
FROM events
WHERE lower(action) = 'cancel'
GROUP BY ALL
