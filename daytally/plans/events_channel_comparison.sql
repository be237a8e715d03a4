-- Register events per active channel: report day against the day before, report month
-- against the month before.
WITH events AS (
    SELECT * EXCLUDE (arrival) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts, subscriber_id, service_name,
                                                                    channel, action, amount) AS arrival
        FROM subscription_events
        WHERE ts IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '$prev_month_first' AND DATE '$month_last'
    ) WHERE arrival = 1
),
regs AS (SELECT channel, CAST(ts AS DATE) AS day FROM events WHERE lower(action) = 'register'),
t AS (
    SELECT c.channel,
           (SELECT count(*) FROM regs r WHERE r.channel = c.channel AND r.day = DATE '$report_date') AS quantity_date,
           (SELECT count(*) FROM regs r WHERE r.channel = c.channel AND r.day = DATE '$day_before') AS quantity_date_minus_1,
           (SELECT count(*) FROM regs r WHERE r.channel = c.channel AND r.day >= DATE '$month_first') AS quantity_month,
           (SELECT count(*) FROM regs r WHERE r.channel = c.channel AND r.day < DATE '$month_first') AS quantity_month_minus_1
    FROM vas_channels c WHERE c.status = 1
)
SELECT channel,
       quantity_date,
       quantity_date_minus_1,
       quantity_date - quantity_date_minus_1 AS delta_quantity,
       CASE WHEN quantity_date = 0 AND quantity_date_minus_1 = 0 THEN CAST(0 AS DECIMAL(38, 2))
            WHEN quantity_date_minus_1 = 0 THEN CAST(100 AS DECIMAL(38, 2))
            ELSE CAST(sign(quantity_date - quantity_date_minus_1) * sign(quantity_date_minus_1) * ((abs(CAST(quantity_date - quantity_date_minus_1 AS HUGEINT)) * 20000 + abs(quantity_date_minus_1))
                      // (2 * abs(CAST(quantity_date_minus_1 AS HUGEINT)))) AS DECIMAL(30, 0)) * 0.01 END::DECIMAL(38, 2) AS percent_change,
       quantity_month,
       quantity_month_minus_1,
       quantity_month - quantity_month_minus_1 AS delta_quantity_month,
       CASE WHEN quantity_month = 0 AND quantity_month_minus_1 = 0 THEN CAST(0 AS DECIMAL(38, 2))
            WHEN quantity_month_minus_1 = 0 THEN CAST(100 AS DECIMAL(38, 2))
            ELSE CAST(sign(quantity_month - quantity_month_minus_1) * sign(quantity_month_minus_1) * ((abs(CAST(quantity_month - quantity_month_minus_1 AS HUGEINT)) * 20000 + abs(quantity_month_minus_1))
                      // (2 * abs(CAST(quantity_month_minus_1 AS HUGEINT)))) AS DECIMAL(30, 0)) * 0.01 END::DECIMAL(38, 2) AS percent_change_month
FROM t
