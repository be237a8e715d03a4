-- Revenue and distinct charged subscribers per day.
WITH events AS (
    SELECT * EXCLUDE (arrival) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts, subscriber_id, service_name,
                                                                    channel, action, amount) AS arrival
        FROM subscription_events
        WHERE ts IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '$start' AND DATE '$end'
    ) WHERE arrival = 1
)
SELECT CAST(CAST(ts AS DATE) AS TIMESTAMP) AS created_at,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS revenue,
       count(DISTINCT subscriber_id) AS abonnement
FROM events
WHERE amount IS NOT NULL
GROUP BY ALL
