-- Subscribers on each service at the end of each day: a pair counts when its last
-- register or cancel event up to that day is a register.
WITH events AS (
    SELECT * EXCLUDE (arrival) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts, subscriber_id, service_name,
                                                                    channel, action, amount) AS arrival
        FROM subscription_events
        WHERE ts IS NOT NULL AND CAST(ts AS DATE) <= DATE '$end'
    ) WHERE arrival = 1
),
changes AS (
    SELECT service_name, subscriber_id, ts, event_id, lower(action) AS act
    FROM events WHERE lower(action) IN ('register', 'cancel')
),
day_states AS (
    SELECT service_name, subscriber_id, CAST(ts AS DATE) AS day, arg_max(act, (ts, event_id)) AS act
    FROM changes GROUP BY ALL
),
pairs AS (SELECT DISTINCT service_name, subscriber_id FROM changes),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '$start', DATE '$end_next', INTERVAL 1 DAY) t(d)),
grid AS (SELECT p.service_name, p.subscriber_id, d.day FROM pairs p CROSS JOIN days d),
base AS (
    SELECT g.service_name, g.day, CAST(count(*) FILTER (WHERE s.act = 'register') AS BIGINT) AS quantity
    FROM grid g
    ASOF LEFT JOIN day_states s
      ON g.service_name = s.service_name AND g.subscriber_id = s.subscriber_id AND g.day >= s.day
    GROUP BY ALL
)
SELECT service_name, CAST(day AS TIMESTAMP) AS created_at, quantity FROM base
