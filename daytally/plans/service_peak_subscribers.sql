-- Periods of each service and the most subscribers it had at one instant, by a running total over all events.
WITH events AS (
    SELECT * EXCLUDE (arrival) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS arrival
        FROM subscription_events WHERE ts IS NOT NULL AND lower(action) IN ('register', 'cancel')
    ) WHERE arrival = 1
),
states AS (
    SELECT service_name, ts, CASE WHEN lower(action) = 'register' THEN 1 ELSE 0 END AS is_on,
           lag(CASE WHEN lower(action) = 'register' THEN 1 ELSE 0 END, 1, 0) OVER (
               PARTITION BY subscriber_id, service_name ORDER BY ts, event_id) AS was_on
    FROM events
),
instants AS (SELECT service_name, ts, sum(is_on - was_on) AS step FROM states GROUP BY ALL),
levels AS (SELECT service_name, ts, sum(step) OVER (PARTITION BY service_name ORDER BY ts) AS level FROM instants),
peaks AS (SELECT service_name, max(level) AS peak FROM levels GROUP BY ALL),
counts AS (
    SELECT service_name, count(*) FILTER (WHERE is_on > was_on) AS periods, sum(is_on - was_on) AS open_periods
    FROM states GROUP BY ALL
)
SELECT c.service_name, CAST(periods AS BIGINT) AS periods, CAST(open_periods AS BIGINT) AS open_periods,
       CAST(peak AS BIGINT) AS peak_subscribers,
       (SELECT min(ts) FROM levels l WHERE l.service_name = c.service_name AND l.level = p.peak AND p.peak > 0) AS peak_at
FROM counts c JOIN peaks p USING (service_name)
WHERE periods > 0
