-- One row per event: earliest arrival among rows with a timestamp and a known action.
WITH events AS (
    SELECT * EXCLUDE (arrival) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts, subscriber_id, service_name,
                                                                    channel, action, amount) AS arrival
        FROM subscription_events
        WHERE ts IS NOT NULL AND lower(trim(action)) IN ('register', 'renew', 'cancel')
    ) WHERE arrival = 1
)
SELECT event_id, ts, subscriber_id, service_name, channel, lower(trim(action)) AS action, amount, ingested_at
FROM events
