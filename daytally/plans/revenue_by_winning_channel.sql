-- Monthly revenue by the channel of the subscriber's latest registration for the service.
WITH events AS (
    SELECT * EXCLUDE (arrival), lower(action) AS act FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS arrival
        FROM subscription_events WHERE ts IS NOT NULL
    ) WHERE arrival = 1
),
credited AS (
    SELECT CAST(date_trunc('month', ts) AS DATE) AS month, subscriber_id, amount,
           last_value(CASE WHEN act = 'register' THEN {'channel': channel} END IGNORE NULLS) OVER (
               PARTITION BY subscriber_id, service_name ORDER BY ts, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS won
    FROM events
)
SELECT month, won.channel AS channel, count(*) AS charges,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS revenue, count(DISTINCT subscriber_id) AS subscribers
FROM credited WHERE amount IS NOT NULL
GROUP BY ALL
