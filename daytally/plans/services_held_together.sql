-- Pairs of services and how many subscribers are on both at the end of the report date.
WITH events AS (
    SELECT * EXCLUDE (arrival) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS arrival
        FROM subscription_events
        WHERE ts IS NOT NULL AND CAST(ts AS DATE) <= DATE '$report_date' AND lower(action) IN ('register', 'cancel')
    ) WHERE arrival = 1
),
held AS (
    SELECT subscriber_id, service_name FROM events GROUP BY ALL
    HAVING lower(arg_max(action, (ts, event_id))) = 'register'
),
counts AS (SELECT service_name, count(*) AS n FROM held GROUP BY ALL)
SELECT a.service_name AS service_a, b.service_name AS service_b, count(*) AS subscribers_both,
       any_value(ca.n) AS subscribers_a, any_value(cb.n) AS subscribers_b
FROM held a JOIN held b ON a.subscriber_id = b.subscriber_id AND a.service_name < b.service_name
JOIN counts ca ON ca.service_name = a.service_name JOIN counts cb ON cb.service_name = b.service_name
GROUP BY a.service_name, b.service_name
